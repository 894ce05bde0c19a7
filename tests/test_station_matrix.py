"""Station median matrix: folding it back to long form gives exactly the
yearly medians of each station's series, and every station keeps one row."""

from __future__ import annotations

from pyspark.sql import functions as F

from luftgeld.plans import readings as readings_plans
from luftgeld.plans import spatial
from tests.compare import assert_same_rows

def test_matrix_folds_back_to_yearly_medians(spark, dataset):
    folder, duck = dataset
    matrix = spatial.station_year_matrix(spark, folder)
    register = spatial.enriched_stations(spark, folder)
    cells = [c for c in matrix.columns if c not in register.columns]
    pollutants = duck.execute(
        readings_plans.CALENDAR_CTE + "SELECT count(DISTINCT pollutant) FROM calendar"
    ).fetchall()[0][0]
    assert len(cells) == pollutants * 26
    assert matrix.columns[: len(register.columns)] == register.columns
    assert matrix.count() == register.count()
    long = (
        matrix.unpivot(["station"], [f"`{c}`" for c in cells], "cell", "value")
        .where(F.col("value").isNotNull())
    )
    assert_same_rows(long, duck, spatial.STATION_YEAR_MATRIX_CELLS_SQL, digits=9)
