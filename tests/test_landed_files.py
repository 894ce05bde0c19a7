"""Loads of landed files.  All file contents are made up for these tests."""

import datetime as dt
from decimal import Decimal

from luftgeld.plans import history, landed_files, premiums, spatial, streams
from tests.xlsx import workbook_bytes

DAY = dt.datetime(2026, 1, 1)
HEADER = "Kanton;Versicherer;Region;Gesch_Jahr;Altersklasse;Altersuntergruppe;Unfalleinschluss;Franchise;Tariftyp;Tarif;Praemie;Extra"


def _land(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), f"{tmp_path}/out"


def test_premium_files_by_header_name(spark, tmp_path):
    text = HEADER + '\r\n\r\nXX;8;R;2027;A;;M;F;T;"a;""b""";12.50;x\r\nXX;8;R;20x;A;K1;M;F;T;t;12.505\r\nXX;;R\r\nXX;8;R;1;A;K;M;F;T;t;1;x;y\r\n'
    files = [(1, "a", text.encode("latin-1"), DAY), (2, "b", b"Kanton;Region\nXX;R\n", DAY)]
    folder, out = _land(spark, tmp_path, "premium_files", files, "file_id long, path string, content binary, landed_at timestamp")
    rows = landed_files.premium_files_load(spark, folder, out).orderBy("row_no").collect()
    assert [(r.row_no, r.versicherer, r.kanton, r.gesch_jahr, r.altersuntergruppe, r.tarif, r.praemie and float(r.praemie)) for r in rows] == [
        (1, 8, "XX", 2027, None, 'a;"b"', 12.5),
        (2, 8, "XX", None, "K1", "t", None),
    ]
    assert {r.row_no: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()} == {3: "bad_insurer", 4: "surplus_cells"}
    assert [r.file_id for r in spark.read.parquet(f"{out}/unusable_files").collect()] == [2]


def test_latest_station_record_counts(spark, tmp_path):
    first = "Station,Tag,Easting,Northing,Meters_Above_Sealevel,Remarks\nUP,U,2600000,1200000,500,a, b\nUP,V,2600000/1200000,,x\n,T,1,1,1\n"
    later = "Tag,Station,Easting,Northing,Meters_Above_Sealevel\nD,DOWN,n/a,1,7\n"
    files = [(1, "a", first.encode(), DAY), (2, "b", later.encode(), DAY)]
    folder, out = _land(spark, tmp_path, "station_files", files, "file_id long, path string, content binary, landed_at timestamp")
    rows = {r.station: r for r in landed_files.station_files_enrich(spark, folder, out).collect()}
    assert (rows["UP"].tag, rows["UP"].altitude_m, rows["UP"].east, rows["UP"].in_range) == ("V", None, 2600000.0, True)
    assert abs(rows["UP"].lat - 46.951) < 0.001 and abs(rows["UP"].lon - 7.4386) < 0.001
    assert (rows["DOWN"].altitude_m, rows["DOWN"].lat, rows["DOWN"].file_id) == (7, None, 2)


def test_register_answers_in_both_forms(spark, tmp_path):
    import json

    text = 'BfsCode,Name,Canton\n12,"Öd, am See",XX\n1x,Au,\n'
    answers = [(1, DAY.date(), json.dumps(text).encode()), (2, DAY.date(), text.encode("latin-1")), (3, DAY.date(), b'{"error": 1}'), (4, DAY.date(), b"")]
    folder, out = _land(spark, tmp_path, "register_answers", answers, "answer_id long, register_date date, content binary")
    rows = landed_files.register_answers_load(spark, folder, out).collect()
    for answer in (1, 2):
        found = sorted((r.row_no, r.bfs_nr, r.name, r.canton) for r in rows if r.answer_id == answer)
        assert found == [(1, 12, "Öd, am See", "XX"), (2, None, "Au", None)]
    assert sorted(r.answer_id for r in spark.read.parquet(f"{out}/answers_without_register").collect()) == [3, 4]


def test_region_workbooks(spark, sf001, tmp_path):
    rows = landed_files.region_workbooks_load(spark, sf001, str(tmp_path / "out"))
    assert rows.count() > 0 and rows.where("sheet_row < 2 or coalesce(kanton, gemeinde, cast(region as string), cast(bfs_nr as string)) is null").count() == 0
    assert rows.where("region is not null").count() > 0.8 * rows.count()
    loaded, reported = rows.select("workbook_id").distinct().count(), spark.read.parquet(str(tmp_path / "out/unusable_workbooks")).count()
    assert loaded + reported == spark.read.parquet(f"{sf001}/workbooks.parquet").count()


def test_family_totals(dataset, spark):
    folder, duck = dataset
    from tests.compare import assert_same_rows

    curated = premiums.curated_premiums(spark, folder).toPandas()
    duck.register("curated", curated)
    assert_same_rows(premiums.family_premium_comparison(spark, folder), duck, premiums.FAMILY_PREMIUM_COMPARISON_SQL)


def test_series_names_match_despite_spelling(spark, tmp_path):
    stations = [("ZÜRI-NORD",), ("Genève",), ("---",)]
    series = [("Züri Nord",), ("zueri nord",), ("GENEVE",), ("--",), ("GENEVE",)]
    from luftgeld.operators.spatial import station_series_map

    found = station_series_map(spark.createDataFrame(stations, "station string"), spark.createDataFrame(series, "station string"))
    assert {r.station: r.series for r in found.collect()} == {"ZÜRI-NORD": ["Züri Nord", "zueri nord"], "Genève": ["GENEVE"], "---": []}


def test_streams_read_a_folder_of_part_files(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/readings.parquet").limit(3000)
    readings.repartition(3).write.parquet(f"{tmp_path}/readings.parquet")
    found = streams.readings_stream_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert found.count() > 0


def test_sibling_tier_of_any_length(spark):
    from luftgeld.operators.premiums import deductible_number, sibling_tiers

    rows = [(1, 2026, "AKL-KIN", k) for k in ("K1", "K2", "K" + "9" * 39, "K1\n")]
    tiers = sibling_tiers(spark.createDataFrame(rows, "versicherer long, gesch_jahr int, altersklasse string, altersuntergruppe string"))
    assert {r.subgroup[:3]: r.siblings for r in tiers.collect()} == {"K1": "0", "K2": "1", "K99": "2+"}
    assert spark.createDataFrame([("300\n",)], "f string").select(deductible_number("f")).first()[0] is None


def test_unusual_files_are_reported_not_fatal(spark, tmp_path):
    """A CR alone ends no record; a file without content gives no rows."""
    lone = HEADER + "\r\nXX;8;R\rS;2027;A;;M;F;T;\"a\rb\";12.50;x\r\n"
    files = [(1, "a", lone.encode("latin-1"), DAY), (2, "b", None, DAY), (3, "c", b"", DAY)]
    folder, out = _land(spark, tmp_path, "premium_files", files, "file_id long, path string, content binary, landed_at timestamp")
    rows = landed_files.premium_files_load(spark, folder, out).collect()
    assert [(r.file_id, r.region, r.tarif) for r in rows] == [(1, "R\rS", "a\rb")]
    assert {r.file_id for r in spark.read.parquet(f"{out}/unusable_files").collect()} == {2, 3}


def test_insurer_sheets_under_both_names(spark, tmp_path):
    upper, lower = landed_files.INSURER_SHEETS
    since = dt.date(1996, 1, 1)
    header = ["Name", "Nummer", "Zugelassen seit", "Sitzkanton"]
    good = workbook_bytes(upper, header, [[" Alpha\u00a0", 8, since, " XX "], [], ["Beta", "0032", "1996-01-01", None], ["  ", 57, None, "YY"], ["Quelle: Amt", None, None, None], ["Gamma", 1.5, None, None]])
    damaged = [bytes(b ^ 255 if i % 97 == n else b for i, b in enumerate(good)) for n in range(12)]
    books = [(1, good), (2, workbook_bytes(lower, ["Nummer", "Name"], [[9, "Delta"]])), (3, workbook_bytes("Info", header, [])), (4, workbook_bytes(upper, ["Nummer"], [[1]])), (5, None), (6, b"junk")]
    books += [(7 + i, book) for i, book in enumerate(damaged)]
    schema = "workbook_id long, path string, content binary, landed_at timestamp"
    folder, out = _land(spark, tmp_path, "workbooks", [(i, f"{i}.xlsx", c, DAY) for i, c in books], schema)
    rows = [tuple(r) for r in landed_files.insurer_workbooks_load(spark, folder, out).collect() if r.workbook_id < 7]
    assert sorted(rows) == [(1, 2, 8, "Alpha", " XX ", since), (1, 4, 32, "Beta", None, None), (1, 5, 57, None, "YY", None), (2, 2, 9, "Delta", None, None)]
    assert {3, 4, 5, 6} <= {r.workbook_id for r in spark.read.parquet(f"{out}/unusable_workbooks").collect()}
    scanned = landed_files.excel_sheet_scan(spark, folder).where("source_file in ('1.xlsx', '2.xlsx')").collect()
    assert {(r.sheet, r.nummer, r.licensed_since) for r in scanned if r.nummer} == {(upper, 8, since), (upper, 32, since), (upper, 57, None), (lower, 9, None)}


def test_insurer_sheets_of_landed_workbooks(spark, sf001):
    rows = landed_files.insurer_workbooks_load(spark, sf001)
    assert rows.count() > 0 and rows.where("name is not null and licensed_since is not null").count() > 0
    assert rows.select("workbook_id", "sheet_row").distinct().count() == rows.count()


def test_pollutant_named_by_digits_stays_text(spark, tmp_path):
    files = [(1, "x/007.csv", b"Datum/Zeit;A\n01.01.2020;1.5\n", DAY)]
    folder, out = _land(spark, tmp_path, "history_files", files, "file_id long, path string, content binary, landed_at timestamp")
    assert [(r.pollutant, r.value) for r in history.history_ingest(spark, folder, out).collect()] == [("007", 1.5)]


def test_regions_compared_with_the_workbook_before(spark):
    """Made-up listings of four workbooks; the second landed last."""
    listings = [
        (1, 2, 10, "AA", 1, "Ort"), (1, 3, 10, "AA", 2, "Ort"), (1, 4, 11, None, 0, "Dorf"), (1, 5, None, "AA", 1, "x"),
        (3, 2, 10, "AA", 1, "Neuort"), (3, 3, 11, None, 0, "Dorf"), (3, 4, 12, "BB", 1, "Au"), (3, 5, 13, "BB", None, "Egg"),
        (4, 2, 11, "CC", 0, "Dorf"),
        (2, 2, 10, "AA", 3, "Neuort"), (2, 3, 12, "BB", 1, "Au"), (2, 4, 11, "CC", 0, "Dorf"), (2, 5, 13, "BB", 2, "Egg"),
    ]
    rows = spark.createDataFrame(listings, "workbook_id long, sheet_row int, bfs_nr long, kanton string, region int, gemeinde string")
    days = [(i, DAY + dt.timedelta(days=n)) for i, n in [(1, 0), (3, 1), (4, 1), (2, 5)]]
    found = landed_files.region_changes(rows, spark.createDataFrame(days, "workbook_id long, landed_at timestamp"))
    assert sorted(tuple(r) for r in found.collect()) == [(10, 2, "Neuort", "AA", 1, "AA", 3), (11, 4, "Dorf", None, 0, "CC", 0)]


def test_latest_delivery_of_a_profile_counts(spark):
    """Made-up premiums: file 1 landed after file 2."""
    def row(file, no, insurer, premium, franchise="FRA-300", year=2027, tarif="T"):
        return (file, no, insurer, "AA", "PR-REG CH1", year, "AKL-ERW", None, "MIT-UNF", franchise, "TAR-BASE", tarif, premium and Decimal(premium))

    rows = [row(2, 1, 8, "100.00"), row(1, 1, 8, "300.00"), row(2, 2, 9, "90.00"), row(1, 2, 9, None), row(1, 3, 7, "0.00"), row(1, 4, 6, "310.00"), row(1, 5, 6, "300.00")]
    rows += [row(1, 6, 5, "300.00", "300"), row(1, 7, 4, "1.00", "FRA-500"), row(1, 8, 4, "1.00", year=2026)]
    names = "file_id long, row_no int, versicherer long, kanton string, region string, gesch_jahr int, altersklasse string, altersuntergruppe string, unfalleinschluss string, franchise string, tariftyp string, tarif string, praemie decimal(10,2)"
    files = spark.createDataFrame([(1, DAY + dt.timedelta(days=1)), (2, DAY)], "file_id long, landed_at timestamp")
    found = landed_files.delivered_offers(spark.createDataFrame(rows, names), files, 2027).collect()
    assert [(r.kanton, r.region_code, tuple(r.offer)) for r in found] == [("AA", "PR-REG CH1", (Decimal("300.00"), 5))]


def test_outlook_covers_every_current_municipality(spark, sf001):
    from luftgeld.plans.registers import municipality_premium_lookup

    outlook, now = landed_files.next_year_premium_outlook(spark, sf001).cache(), municipality_premium_lookup(spark, sf001)
    assert outlook.select("hist_code", "premium_2026").exceptAll(now.select("hist_code", "min_premium")).count() == 0
    assert outlook.count() == now.count() and outlook.where("premium_2027 > 0 and cheapest_insurer is not null").count() > 0
    assert dict(outlook.dtypes)["change"] == "decimal(11,2)"
