"""Corpus operators against plain Python versions, over small made-up rows
with nulls, empty and very long texts, repeats and clashing column names.
All keys, tokens, people and numbers here are invented."""

import hashlib
import re

import pytest

from luftgeld.llm import decontamination, language_id, licences, mixing, secrets, surrogates

ODD = [(None, "some text here"), (1, None), (2, ""), (3, " \n "), (4, "word"), (4, "word"), (5, "long " * 30_000)]


def frame(spark, rows):
    """Documents with columns named like those that the operators use inside."""
    inner = ["text_key", "copies", "_decision", "_text_key", "_surrogates", "_assign", "_access", "_hex", "_runs", "_language", "_row", "_source", "_source_size", "_target", "_copies", "_copy"]
    wide = [(i, text, "en", "s", *inner) for i, text in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in inner)).repartition(3)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_words_covered(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:15])), (2, "Short, item"), (3, None), (4, "!!"), (10, " ".join(words[20:30])), (None, "lone")]
    texts = [*ODD, (6, "x " + " - ".join(words[2:13]).upper() + " y short item"), (7, " ".join(words[20:29])), (8, " ".join(words[:40]) + " lone")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def expected(text):
        found, own = set(), decontamination.words_of(text)
        hit = [False] * len(own)
        for item, of_item in items:
            of_item = decontamination.words_of(of_item)
            size = min(10, len(of_item))
            windows = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if size and tuple(own[i : i + size]) in windows:
                    found.add(str(item) if item is not None else "")
                    hit[i : i + size] = [True] * size
        return len(own), sum(hit), len(found), digest(",".join(sorted(found)))

    rows = decontamination.benchmark_overlap(frame(spark, texts), benchmark).collect()
    assert sorted(((r.doc_id, tuple(r)[1:5]) for r in rows), key=str) == sorted(((i, expected(t)) for i, t in texts), key=str)
    kept = decontamination.without_benchmark_passages(frame(spark, texts), benchmark)
    assert kept.count() == sum(not expected(t)[1] for _, t in texts) and kept.columns == frame(spark, []).columns
    assert decontamination.benchmark_overlap(frame(spark, texts), benchmark.limit(0)).where("contaminated").count() == 0


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 4000, "b": 100, "c": 3000, None: 1000}
    rows = [(i, "w " * 10, "en", source) for source, n in sizes.items() for i in range(n)] + [(-1, None, None, "empty")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {r.source: (r.source_size, r.target) for r in mixing.source_targets(documents).collect()}
    # b stops at three times its size; the rest is shared 5 : 1 : 2 by a, c and null (the fifth of the sorted sources).
    left = 81_000 - 3000
    assert targets["b"] == (1000, 3000.0) and targets["empty"] == (0, 0.0)
    weights = {"a": 5, "c": 1, None: 2}
    free = {k: left * w / 8 for k, w in weights.items()}
    capped = {k: min(free[k], 3 * sizes[k] * 10) for k in free}
    assert sum(t for _, t in targets.values()) == pytest.approx(81_000)
    assert all(targets[k][1] <= 3 * sizes[k] * 10 for k in capped)
    documents = documents.withColumns({"copies": mixing.F.lit(1), "target": mixing.F.lit(2)})
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    taken = {r.source: 10 * r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(taken[k] == pytest.approx(targets[k][1], rel=0.06) for k in ("a", "b", "c", None))
    assert mixed.exceptAll(mixing.mixed_documents(documents.repartition(7))).count() == 0
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_mix_draws_rows_without_or_with_repeated_ids(spark):
    rows = [(None if i % 2 else 7, f"w{i} " * 10, "en", "ab"[i % 3 == 0]) for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {r.source: r.target for r in mixing.source_targets(documents).collect()}
    taken = {r.source: 10 * r["count"] for r in mixing.mixed_documents(documents).groupBy("source").count().collect()}
    assert taken == {source: pytest.approx(target, rel=0.06) for source, target in targets.items()}
    odd = frame(spark, ODD)
    assert mixing.mixed_documents(odd).columns == odd.columns and mixing.mixed_documents(odd).exceptAll(odd).count() == 0


def test_personal_data_gets_consistent_surrogates(spark):
    texts = {
        10: "Mail Ann.Lee@corp.test or ann.lee@corp.test, call +41 (79) 555-0101 or +41 79 555 0101.",
        11: "Frau Vera Muster and Herr Tom Muster; card 4111 1111 1111 1111 = 4111111111111111; host 10.1.2.3, not v1.2.3.",
        12: "Господин Тестов and 123-45-6789",
        13: "Nothing here: 12, 2026-01-02, a@b, 3.14.",
    }
    documents = frame(spark, [*ODD, *texts.items()])
    result = surrogates.with_surrogates(documents, "key")
    assert result.columns == documents.columns
    rows = result.collect()
    got = {r.doc_id: r.text for r in rows}
    assert sorted((r for r in rows if r.doc_id not in texts), key=str) == sorted((r for r in documents.collect() if r.doc_id not in texts), key=str)
    assert got[13] == texts[13]
    one, two = re.findall(r"\S+@post\.example", got[10])
    assert one == two
    phones = re.search(r"call (\+41 \(\d\d\) \d{3}-\d{4}) or (\+41 \d\d \d{3} \d{4})\.$", got[10]).groups()
    assert len({re.sub(r"\D", "", p) for p in phones}) == 1 and "5550101" not in re.sub(r"\D", "", got[10])
    woman, hers, man, his, spaced, plain = re.match(r"Frau (\S+) (\S+) and Herr (\S+) (\S+); card (\d{4} \d{4} \d{4} \d{4}) = (\d{16}); host \S+, not v1\.2\.3\.$", got[11]).groups()
    assert woman.endswith("a") and man.endswith(tuple(surrogates.ENDS["latin-m"].split())) and hers == his != "Muster" and spaced.replace(" ", "") == plain != "4" + "1" * 15
    assert re.fullmatch(r"Господин [А-я]+ and \d{3}-\d{2}-\d{4}", got[12])
    assert surrogates.with_surrogates(documents, "other").where("doc_id = 10").first().text != got[10]


def test_names_keep_their_form_and_family(spark):
    """All people here are made up."""
    texts = [
        "Mr John Smith met Mr Smith, Mrs SMITH and Ms Anna Smith-Jones.",
        "Mr John Fitzgerald Kennedy; Frau Anna Müller-Meier; Mr O'Brien; Mr. J. Smith; Mr. J.R. Smith's car",
        "Herr von Berg, Frau Dr. Vera de la Cruz Herr Tom Berg went. Mr X. then",
    ]
    one, two, three = (r.text for r in surrogates.with_surrogates(frame(spark, list(enumerate(texts))), "key").orderBy("doc_id").collect())
    word = r"[A-Z][a-z]+"
    john, smith, again, loud, anna, double, jones = re.fullmatch(rf"Mr ({word}) ({word}) met Mr ({word}), Mrs ([A-Z]+) and Ms ({word}) ({word})-({word})\.", one).groups()
    assert smith == again == loud.capitalize() == double and len({john, smith, anna, jones}) == 4
    found = re.fullmatch(rf"Mr ({word}) {word} {word}; Frau ({word}) {word}-{word}; Mr ([A-Z])'{word}; Mr\. ([A-Z])\. ({word}); Mr\. ([A-Z])\.([A-Z])\. ({word})'s car", two).groups()
    assert found[:2] == (john, anna) and found[2] != "O" and found[3] == found[5] != "J" and found[6] != "R" and found[4] == found[7] == smith
    berg, same = re.fullmatch(rf"Herr von ({word}), Frau Dr\. {word} de la {word} Herr {word} ({word}) went\. Mr [A-Z]\. then", three).groups()
    assert berg == same
    left = {w for text in texts for w in re.findall(r"[^\W\d_]{3,}", text)} & {w for text in (one, two, three) for w in re.findall(r"[^\W\d_]{3,}", text)}
    assert left <= {"met", "Mrs", "and", "Frau", "car", "Herr", "von", "went", "then"}


def test_key_comes_from_the_settings_or_the_texts(spark):
    documents = frame(spark, [(1, "a"), (2, "b"), (3, None)])
    made = surrogates.surrogate_key(documents)
    assert made == surrogates.surrogate_key(documents.repartition(2)) != surrogates.surrogate_key(documents.where("doc_id = 1"))
    spark.conf.set(surrogates.KEY_SETTING, "made up")
    assert surrogates.surrogate_key(documents) == "made up"
    spark.conf.unset(surrogates.KEY_SETTING)


def test_national_phone_numbers(spark):
    # All numbers are made up.
    phones = ["06 12 34 56 78", "06.12.34.56.78", "0612345678", "06\u00a012\u00a034\u00a056\u00a078", "079 123 45 67", "044/123 45 67", "030 1234567", "(030) 1234567", "030 / 123 45 67", "030-1234567"]
    phones += ["0171 2345678", "089 12 34 56 78", "020 7946 0958", "07911 123456", "612 345 678", "612 34 56 78", "912-345-678", "555 123 4567", "555-123-4567", "(555) 123-4567"]
    others = ["01.02.2026", "01/02/2026 12:30", "2026 01 02", "1 612 345 678", "612 345 678 901", "612 345 678 €", "CHF 612 345 678", "012 34 56", "01 02 03 04 05 06 07", "100 200 300", "0.612345678", "3.14159 26535", "v06.12.34", "12 34 56 78", "ISBN 978-3-16-148410-0", "10 000 000"]
    rows = [(i, f"Tel. {text}, or later.") for i, text in enumerate(phones + others)]
    got = {r.doc_id: r.text for r in surrogates.with_surrogates(frame(spark, rows), "key").collect()}
    for i, text in rows:
        if i < len(phones):
            assert got[i] != text and re.sub(r"\d", "9", got[i]) == re.sub(r"\d", "9", text), text
            assert not text[5:].lstrip("(").startswith("0") or got[i][5:].lstrip("(")[:2] == text[5:].lstrip("(")[:2]
        else:
            assert got[i] == text
    assert {r.kind for r in spark.createDataFrame([("078-05-1120",)], "m string").select(surrogates._kind(surrogates.F.col("m")).alias("kind")).collect()} == {"ssn"}
    same = {re.sub(r"\D", "", got[phones.index(p)]) for p in phones[:4]}
    assert len(same) == 1


def test_distinct_entities_stay_distinct(spark):
    names = spark.range(3000).selectExpr("'name' kind", "'latin-f' form", "concat('N', id) entity")
    hosts = spark.range(3000).selectExpr("'ip' kind", "'' form", "concat_ws('.', 10, 0, id div 256, id % 256) entity")
    short = spark.range(9000).selectExpr("'phone' kind", "'' form", "lpad(id, 4, '0') entity")
    found = surrogates.surrogates(names.union(hosts).union(short), "key")
    assert found.select("kind", "surrogate").distinct().count() == 15_000


def test_many_people_keep_the_form_of_a_name(spark):
    from pyspark.sql import functions as F

    forms = F.array(*[F.lit(f"{script}-{gender}") for script in surrogates.SYLLABLES for gender in "fm"])
    people = spark.range(120_000).select(F.lit("name").alias("kind"), F.get(forms, (F.col("id") % 6).cast("int")).alias("form"), F.concat(F.lit("N"), "id").alias("entity"))
    found = surrogates.surrogates(people, "key").cache()
    assert found.select("surrogate").distinct().count() == 120_000
    assert found.where(~F.col("surrogate").rlike(r"^\p{Lu}\p{Ll}+(-\p{Lu}\p{Ll}+)?$")).count() == 0
    assert found.where(F.contains("surrogate", F.lit("-"))).count() < 10
    ranks = spark.range(3000).select(surrogates._second_name("greek", F.col("id")).alias("name"))
    assert ranks.distinct().count() == 3000


def test_secret_places(spark):
    hexes, key = "0123456789abcdef" * 2, "AKIA" + "X7" * 8
    texts = [*ODD, (6, f"é PassWord = '{hexes}' and {key}; token: short api_key:abc secret=token:abcdef"), (7, "aB3" + "xQ9/zT4kLm+W" * 4), (8, "internationalizationcommittee_members")]
    ratios = secrets.likelihood_ratios(secrets.labelled_samples(frame(spark, [(i, "the ordinary words of a plain international committee with members " * 5) for i in range(50)])))
    rows = secrets.find_secrets(frame(spark, texts), ratios).collect()
    spans = {r.doc_id: [(secrets.KINDS[s.kind], r.text[s.start : s.end]) for s in r.spans] for r in rows}
    assert spans[6] == [("assign", f"PassWord = '{hexes}"), ("hex", hexes), ("access", key)]
    assert spans[7] == [("random", texts[-2][1])]
    assert not any(spans[i] for i in spans if i not in (6, 7))


def test_random_strings_are_told_from_words(spark):
    documents = frame(spark, [(i, f"station_{w} measured_{w} {w}_values of the municipality register") for i, w in enumerate(["north", "south", "yearly", "median"] * 30)])
    samples = secrets.labelled_samples(documents)
    held = spark.range(500).selectExpr("base64(unhex(sha2(concat('held out ', id), 256))) run", "true random")
    held = held.union(spark.createDataFrame([("yearly_median_of_stations", False), ("municipality_register", False), ("measured_values_north", False)], "run string, random boolean"))
    from pyspark.sql import functions as F

    ratio = secrets.ratio_of(F.col("run"), secrets.likelihood_ratios(samples))
    right = held.select((ratio >= secrets.LEAST_RATIO).alias("found"), "random").where("found = random").count()
    assert right >= 0.98 * held.count()


def test_licences_despite_their_form(spark):
    full = next(text for name, text in licences.KNOWN_LICENCES if name == "0BSD")
    texts = [*ODD, (6, "Copyright (c) 2020 Someone\n\n" + full.lower().replace(",", " ,")), (7, "Text.\n* RELEASED under the MIT licence *\nLicensed under CC-BY 4.0"), (8, "no licence at all")]
    rows = licences.scan_licences(frame(spark, texts), licences.licence_digests(spark)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.licences, r.whole_text) for r in rows if r.licences} == {6: ("0BSD", True), 7: ("CC-BY-4.0,MIT", False)}


def test_ordinary_identifiers_are_no_secrets(spark):
    from pyspark.sql import functions as F

    text = "Install the latest version of this package and read the user guide before you make a request; every document has a title, an index, some quick examples and a profile of its author in the public archive"
    documents = frame(spark, [(i, " ".join(text.split()[i % 9 :])) for i in range(400)])
    ratios = secrets.likelihood_ratios(secrets.labelled_samples(documents))
    held = ["/docs/user/guide/install", "user_profile_version_2024", "/blog/2021/11/how-to-read-the-archive", "/api/v2/documents/48213/titles", "getDocumentTitleAndIndex", "QuickRequestProfileExample", "2024-01-15-release-notes-draft", "=" * 40, "-" * 40]
    found = secrets.find_secrets(frame(spark, [(i, f"See {run} there") for i, run in enumerate(held)]), ratios)
    assert [r.text for r in found.where(F.size("spans") > 0).collect()] == []
    # Random strings are still found, also short ones.
    strings = spark.range(500).selectExpr("substring(base64(unhex(sha2(concat('held out ', id), 256))), 1, 20) run")
    assert strings.where(secrets.ratio_of(F.col("run"), ratios) >= secrets.LEAST_RATIO).count() >= 490


def test_whole_licence_texts(spark):
    texts = {}
    for name, text in licences.licence_texts():
        texts.setdefault(name, text)
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= texts.keys()
    names = sorted(texts)
    rows = [(i, texts[name].upper()) for i, name in enumerate(names)]
    # The people and companies are made up.
    short = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]
    rows += [(100 + i, f"The {name} License\n\nCopyright (c) 2019, 2021 Some Company\nCopyright (c) Other Person\nAll rights reserved.\n\n" + texts[name]) for i, name in enumerate(short)]
    rows += [(200 + i, " ".join(f"{name} License Copyright (c) 2020 Some Person {texts[name]}".split())) for i, name in enumerate(short)]
    rows += [(300, texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Company nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))]
    rows += [(301, texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some Company")), (302, texts["GPL-2.0-only"].partition("END OF TERMS")[0]), (303, " ".join(texts["GPL-3.0-only"].split()))]
    cut = [(400 + i, texts[name][: len(texts[name]) // 2]) for i, name in enumerate(names)]
    expected = dict(enumerate(names)) | {n + i: name for n in (100, 200) for i, name in enumerate(short)} | {300: "BSD-3-Clause", 301: "Apache-2.0", 302: "GPL-2.0-only", 303: "GPL-3.0-only"}
    found = licences.scan_licences(frame(spark, rows + cut), licences.licence_digests(spark)).where("whole_text").collect()
    assert {r.doc_id: r.licences for r in found} == expected


def test_languages_are_learned(spark):
    words = {"aa": "the of and with that from this", "bb": "der die und mit das von nicht"}
    rows = [(i, " ".join((words[lang].split() * 9)[i % 5 : 20 + i % 7]), lang) for i in range(400) for lang in words]
    documents = spark.createDataFrame([(2 * i + (lang == "bb"), text, lang) for i, text, lang in rows] + [(-1, None, None), (-2, "12 !", "aa")], "doc_id long, text string, lang string")
    found = language_id.with_language(documents).where(language_id.held_out() | (documents.doc_id < 0)).collect()
    assert {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id < 0} == {-1: ("und", 0.0), -2: ("und", 0.0)}
    known = [r for r in found if r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.98 * len(known) > 100
    assert language_id.in_known_language(documents).count() == 800
    odd = frame(spark, ODD)
    assert language_id.in_known_language(odd).columns == odd.columns
    assert odd.where(language_id.held_out().isNull()).count() == 0
    assert language_id.with_language(documents.limit(0)).count() == 0
