"""Jobs that load landed files: premium deliveries, station exports, answers
of the municipality register and premium-region workbooks.

Each job writes its table and a report of the files that it could not use
below ``out_dir``, by default a new folder in the shared folder, and returns
the table as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from luftgeld.functions.numbers import INTEGER_PATTERN
from luftgeld.functions.text import strip_ws
from luftgeld.operators.reconcile import row_count_differences
from luftgeld.operators.spatial import station_enrichment
from luftgeld.plans.registers import municipality_premium_lookup
from luftgeld.session import materialize, run_dir
from luftgeld.sources.delimited import json_string_or_latin1, landed_records, latin1
from luftgeld.sources.excel import sheet_tables, workbook_rows
from luftgeld.sources.files import write_csv, write_table
from luftgeld.sources.landed import read_landed

PREMIUM_COLUMNS = [
    "Versicherer", "Kanton", "Region", "Gesch_Jahr", "Altersklasse", "Altersuntergruppe",
    "Unfalleinschluss", "Franchise", "Tariftyp", "Tarif", "Praemie",
]
REGION_SHEET = "Anhang EDI Ver. über die PR"
INSURER_SHEETS = ["Zugelassene Krankenversicherer", "zugelassene krankenversicherer"]


def _whole(name: str, kind: str) -> Column:
    return F.when(F.col(name).rlike(INTEGER_PATTERN), F.col(name).try_cast(kind))


def _reported(records: DataFrame, target: str, name: str) -> DataFrame:
    """Write the files that gave no rows; return the records of the others."""
    write_table(records.where("row_no is null").drop("row_no", "n_surplus"), f"{target}/{name}")
    return records.where("row_no is not null")


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def premium_files_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Premium deliveries by header name.  Records with surplus cells or
    without an insurer number are written to a quarantine with the reason."""
    target = out_dir or run_dir(spark, "premium_files_load")
    files = read_landed(spark, folder, "premium_files")
    records = materialize(landed_records(files, "file_id", PREMIUM_COLUMNS, sep=";", text=latin1))
    insurer = _whole("Versicherer", "bigint")
    reason = F.when(F.col("n_surplus") > 0, "surplus_cells").when(insurer.isNull(), "bad_insurer")
    checked = _reported(records, target, "unusable_files").withColumn("reason", reason)
    write_table(checked.where("reason is not null"), f"{target}/quarantine")
    premium = F.when(F.col("Praemie").rlike(r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"), F.col("Praemie").try_cast("decimal(10,2)"))
    typed = {"Versicherer": insurer, "Gesch_Jahr": _whole("Gesch_Jahr", "int"), "Praemie": premium}
    good = checked.where("reason is null").select("file_id", "row_no", *[typed.get(c, F.col(c)).alias(c.lower()) for c in PREMIUM_COLUMNS])
    return _written(good, f"{target}/premiums")


def station_files_enrich(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The latest record of every station with its WGS84 position, also written
    as CSV with a header."""
    target = out_dir or run_dir(spark, "station_files_enrich")
    files = read_landed(spark, folder, "station_files")
    names = ["Station", "Tag", "Easting", "Northing", "Meters_Above_Sealevel"]
    records = _reported(materialize(landed_records(files, "file_id", names)), target, "unusable_files")
    dated = records.where("Station is not null").join(files.select("file_id", "landed_at"), "file_id")
    cells = F.struct("Tag", "Easting", "Northing", _whole("Meters_Above_Sealevel", "int").alias("altitude_m"), "file_id")
    latest = dated.groupBy(F.col("Station").alias("station")).agg(F.max_by(cells, F.struct("landed_at", "file_id", "row_no")).alias("last"))
    nothing = F.lit(None).cast("string")
    stations = latest.select("station", "last.*").withColumns({"location_type": nothing, "remarks": nothing, "series_name": nothing})
    register = station_enrichment(stations).join(stations.select("station", "file_id"), "station")
    register = _written(register.select("station", "tag", "altitude_m", "east", "north", "in_range", "lat", "lon", "file_id"), f"{target}/stations")
    write_csv(register, f"{target}/stations_csv")
    return register


def register_answers_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dated municipality rows from answers sent as a JSON string or as text."""
    target = out_dir or run_dir(spark, "register_answers_load")
    answers = read_landed(spark, folder, "register_answers")
    records = materialize(landed_records(answers, "answer_id", ["Name", "Canton"], ("BfsCode",), text=json_string_or_latin1))
    dated = _reported(records, target, "answers_without_register").join(answers.select("answer_id", "register_date"), "answer_id")
    rows = dated.select("answer_id", "row_no", "register_date", _whole("BfsCode", "bigint").alias("bfs_nr"), F.col("Name").alias("name"), F.col("Canton").alias("canton"))
    return _written(rows, f"{target}/register")


def _whole_cell(name: str, kind: str) -> Column:
    """A whole number, which workbooks may also store with a decimal part."""
    plain = F.regexp_replace(F.col(name), r"\..*", "")
    return F.when(F.col(name).rlike(r"^[+-]?[0-9]+(\.0+)?\z"), plain.try_cast(kind))


def _workbook_records(rows: DataFrame, target: str) -> DataFrame:
    """Write the workbooks that gave no rows; return the rows of the others."""
    rows = materialize(rows)
    write_table(rows.where("sheet_row is null").select("workbook_id", "problem"), f"{target}/unusable_workbooks")
    return rows.where("sheet_row is not null")


def region_workbooks_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The premium-region sheet of every workbook that has one."""
    target = out_dir or run_dir(spark, "region_workbooks_load")
    workbooks = read_landed(spark, folder, "workbooks")
    rows = _workbook_records(workbook_rows(workbooks, "workbook_id", [REGION_SHEET], ["Kanton", "Region", "Gemeinde"], ("BFS-Nr.",)), target)
    table = rows.select(
        "workbook_id",
        "sheet_row",
        _whole_cell("`BFS-Nr.`", "bigint").alias("bfs_nr"),
        F.col("Kanton").alias("kanton"),
        _whole_cell("Region", "int").alias("region"),
        F.col("Gemeinde").alias("gemeinde"),
    )
    return _written(table, f"{target}/fee_regions")


def region_changes(listings: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Listings of a municipality whose canton or region differs from its listing
    in the nearest earlier workbook that has one.

    ``listings``: the rows of :func:`region_workbooks_load`; ``workbooks``:
    ``workbook_id, landed_at``.  Of repeated listings in one workbook the first
    counts."""
    row = F.struct("sheet_row", "gemeinde", "kanton", "region")
    first = listings.where("bfs_nr is not null and region is not null").groupBy("bfs_nr", "workbook_id").agg(F.min_by(row, "sheet_row").alias("now"))
    in_time = Window.partitionBy("bfs_nr").orderBy("landed_at", "workbook_id")
    dated = first.join(workbooks.select("workbook_id", "landed_at"), "workbook_id").withColumn("before", F.lag("now").over(in_time))
    same = F.col("now.kanton").eqNullSafe(F.col("before.kanton")) & (F.col("now.region") == F.col("before.region"))
    return dated.where(F.col("before").isNotNull() & ~same).select(
        "bfs_nr",
        "workbook_id",
        "now.gemeinde",
        F.col("before.kanton").alias("kanton_before"),
        F.col("before.region").alias("region_before"),
        "now.kanton",
        "now.region",
    )


def premium_region_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities that change canton or premium region between workbooks."""
    return region_changes(region_workbooks_load(spark, folder), read_landed(spark, folder, "workbooks"))


def insurer_workbooks_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The insurer sheet of every workbook that has one, under either name.  Rows
    without a whole insurer number, such as a source line, are no insurers."""
    target = out_dir or run_dir(spark, "insurer_workbooks_load")
    workbooks, since = read_landed(spark, folder, "workbooks"), "Zugelassen seit"
    cells = workbook_rows(workbooks, "workbook_id", INSURER_SHEETS, ["Nummer", "Name"], ("Sitzkanton", since), dates=(since,))
    table = _workbook_records(cells, target).select(
        "workbook_id",
        "sheet_row",
        _whole_cell("Nummer", "bigint").alias("nummer"),
        F.nullif(strip_ws("Name"), F.lit("")).alias("name"),
        F.col("Sitzkanton").alias("seat_canton"),
        F.col(since).try_cast("date").alias("licensed_since"),
    )
    return _written(table.where("nummer is not null"), f"{target}/insurers")


def excel_sheet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The insurer sheets of all workbooks as they are, with typed cells; a cell
    of another kind is null."""
    schema = T.StructType().add("Nummer", "long").add("Name", "string").add("Sitzkanton", "string").add("Zugelassen seit", "date")
    rows, _ = sheet_tables(read_landed(spark, folder, "workbooks"), INSURER_SHEETS, schema)
    return rows.toDF("source_file", "sheet", "row_no", "nummer", "name", "seat_canton", "licensed_since")


def station_wgs84_file_load(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Enriched station files from a folder.  Their column WGS84_Latitude holds
    the longitude and WGS84_Longitude the latitude; here each has its own."""
    target = out_dir or run_dir(spark, "station_wgs84_file_load")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).withColumn("file_id", F.xxhash64("path"))
    names = ["Station", "Tag", "Meters_Above_Sealevel", "Locationtype", "Remarks", "WGS84_Latitude", "WGS84_Longitude"]
    records = _reported(materialize(landed_records(files, "file_id", names)), target, "unusable_files")
    stations = records.select(
        F.col("Station").alias("station"),
        F.col("Tag").alias("tag"),
        _whole("Meters_Above_Sealevel", "int").alias("altitude_m"),
        F.col("Locationtype").alias("location_type"),
        F.col("Remarks").alias("remarks"),
        F.col("WGS84_Longitude").try_cast("double").alias("lat"),
        F.col("WGS84_Latitude").try_cast("double").alias("lon"),
    )
    return _written(stations, f"{target}/stations")


def premium_delivery_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Premium rows that the landed deliveries and the release do not have in
    common, with how often each has them."""
    columns = [name.lower() for name in PREMIUM_COLUMNS]
    return row_count_differences(premium_files_load(spark, folder), read_landed(spark, folder, "premiums"), columns, "n_delivered", "n_release")


def delivered_offers(deliveries: DataFrame, files: DataFrame, business_year: int) -> DataFrame:
    """Cheapest adult base premium per canton and region in the deliveries for a
    year, with the smallest number of an insurer that has it.

    A profile that is delivered again replaces the earlier one, also by an empty
    premium: the latest file counts, then the larger file_id and row_no."""
    profile = [c for c in deliveries.columns if c not in ("file_id", "row_no", "praemie")]
    wanted = deliveries.where(
        (F.col("gesch_jahr") == business_year)
        & (F.col("altersklasse") == "AKL-ERW")
        & (F.col("unfalleinschluss") == "MIT-UNF")
        & (F.col("tariftyp") == "TAR-BASE")
        & F.col("franchise").isin("FRA-300", "300")
    ).join(files.select("file_id", "landed_at"), "file_id")
    latest = wanted.groupBy(*profile).agg(F.max_by(F.struct("praemie"), F.struct("landed_at", "file_id", "row_no")).alias("last"))
    offers = latest.where("last.praemie > 0").groupBy("kanton", F.col("region").alias("region_code"))
    return offers.agg(F.min(F.struct("last.praemie", "versicherer")).alias("offer"))


def next_year_premium_outlook(spark: SparkSession, folder: str, business_year: int = 2027) -> DataFrame:
    """Every current municipality's cheapest adult base premium of this year and,
    from the landed deliveries, of the next."""
    offers = delivered_offers(premium_files_load(spark, folder), read_landed(spark, folder, "premium_files"), business_year)
    this_year = municipality_premium_lookup(spark, folder, business_year - 1).drop("cheapest_insurer")
    now, then = f"premium_{business_year - 1}", f"premium_{business_year}"
    return this_year.join(offers, ["kanton", "region_code"], "left").select(
        "hist_code",
        "name",
        "kanton",
        "region_code",
        F.col("min_premium").alias(now),
        F.col("offer.praemie").alias(then),
        (F.col("offer.praemie") - F.col("min_premium")).alias("change"),
        F.col("offer.versicherer").alias("cheapest_insurer"),
    )
