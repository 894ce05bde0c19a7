"""Personal data replaced by surrogates, in Spark expressions only.

Mail addresses, phone, card and social security numbers, IP addresses and
names after a title are found in whole texts.  Every distinct entity gets a
replacement of its own type that depends on a secret key: numbers keep the
format in which each mention is written.  Each part of a name has a surrogate of
its own, so "Mr Smith" keeps the family name of "Mr John Smith"; names keep their
gender, script, number of words, hyphens, apostrophes, initials and capitals.
Mentions that mean the same entity get the same surrogate.  Two entities that
would get the same one are told apart by their rank, so that distinct entities
stay distinct.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from luftgeld.llm.tables import free_names, read_table, written

# Titles by the gender that they state.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "Госпожа", "Κυρία"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Господин", "Κύριος"],
}
# Made-up names are built from syllables (starts, vowels and closes by script) and
# an end by script, gender and part of the name: millions of names of each form.
SYLLABLES = {
    "latin": ["b d f g h j k l m n p r s t v w br dr gr kr tr st", "a e i o u", "k l m n r s t"],
    "cyrillic": ["б в г д ж з к л м н п р с т ф х ч ш бр гр др кр", "а е и о у", "й л м н р с т"],
    "greek": ["β γ δ ζ θ κ λ μ ν π ρ σ τ φ χ βρ γρ δρ κρ πρ τρ στ", "α ε ι ο υ", "κ λ μ ν ρ σ"],
}
ENDS = {
    "latin-f": "a ea ella etta ia ina isa ora",
    "latin-m": "ald en ert ik in o or us",
    "latin-family": "berg by dal feld holm mann sen stad",
    "cyrillic-f": "а елла ея ина ия ора",
    "cyrillic-m": "ан ей ен ий ир ор",
    "cyrillic-f-family": "дова кина лева мова нина рова сина това",
    "cyrillic-m-family": "дов кин лев мов нин ров син тов",
    "greek-f": "έλλα ία ίνα ούλα ώνη",
    "greek-m": "έας ης ιος ος ων",
    "greek-f-family": "ίδου άκη έλλη οπούλου",
    "greek-m-family": "ίδης άκης έλλης όπουλος",
}
# Small words inside family names, which stay as they are.
PARTICLES = ["da", "de", "del", "della", "den", "der", "di", "dos", "du", "la", "le", "ten", "ter", "van", "vom", "von", "zu", "zur"]
KEY_SETTING = "spark.luftgeld.surrogateKey"

# National phone numbers: with a leading 0 as in France, Switzerland, Germany and
# Britain, with nine digits as in Spain, and with ten as in North America.  The
# blanks may be protected ones.  Longer rows of groups, dates and amounts of
# money are no phone numbers; nine digits without any blank are not told from others.
_BLANK = "[ \u00a0\u202f]"
_NATIONAL = "|".join([
    rf"0[1-9](?<pair>{_BLANK}|[.-]|)\d{{2}}(?:\k<pair>\d{{2}}){{3}}",
    rf"(?:\(0[1-9]\d{{0,4}}\){_BLANK}?|0[1-9]\d{{1,4}}(?:{_BLANK}?[/-]{_BLANK}?|{_BLANK}))(?:\d{{6,8}}|\d{{3,4}}(?:{_BLANK}|-)\d{{3,4}}|\d{{2,4}}(?:(?:{_BLANK}|-)\d{{2,4}}){{2,3}})",
    r"0[1-9]\d{8,9}",
    rf"[6-9]\d{{2}}(?<group>{_BLANK}|-)\d{{3}}\k<group>\d{{3}}",
    rf"[6-9]\d{{2}}(?<two>{_BLANK}|[.-])\d{{2}}\k<two>\d{{2}}\k<two>\d{{2}}",
    rf"[2-9]\d{{2}}{_BLANK}\d{{3}}(?:{_BLANK}|-)\d{{4}}",
])
_MONEY = r"[€$£%]|(?:EUR|CHF|USD|GBP|[Ee]uros?|[Ff]rancs?|Franken|[Dd]ollars?|francos)\b"

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_LETTERS = r"[\p{L}\p{M}]"
_WORD = rf"(?:\p{{Lu}}\.{_BLANK}?)*\p{{Lu}}{_LETTERS}*+(?:-{_LETTERS}++|['’]\p{{Lu}}{_LETTERS}*+)*+"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}){_BLANK})*"
_ADDRESS = rf"(?:{_TITLE})\.?{_BLANK}(?:(?:Dr|Prof)(?!\p{{L}})\.?{_BLANK})*+"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
    rf"|(?<![\p{{L}}\d])(?<!\d[ \u00a0\u202f.,/:-])(?<!(?:[€$£]|EUR|CHF|USD|GBP){_BLANK}?)(?:{_NATIONAL})(?!\d|[ \u00a0\u202f.,/:-]\d|{_BLANK}?(?:{_MONEY}))",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "name": rf"(?=[{''.join(sorted({t[0] for t in _TITLE.split('|')}))}])(?<!\p{{L}}){_ADDRESS}{_PARTICLES}{_WORD}(?:{_BLANK}{_PARTICLES}(?!(?:{_TITLE})(?!\p{{L}})){_WORD})*+",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _may_hold_entities() -> Column:
    """True for every text with an entity and few others; it takes a tenth of
    the time of the search itself."""
    return F.contains("text", F.lit("@")) | F.col("text").rlike("[0-9][0-9.()/ \u00a0\u202f-]{5}") | F.col("text").rlike(PATTERNS["name"])


def _number(digest: Column, start: int, most: int) -> Column:
    """A number below ``most`` from hex digits of a digest."""
    return F.conv(F.substring(digest, start, 12), 16, 10).cast("long") % most


def _made_name(form: str, digest: Column) -> Column:
    """A name of three syllables and an end, all from one digest."""
    starts, vowels, closes = (x.split() for x in SYLLABLES[form.partition("-")[0]])
    open_, closed = [a + b for a in starts for b in vowels], [a + b + c for a in starts for b in vowels for c in closes]
    pick = lambda parts, start: F.get(F.split(F.lit(" ".join(parts)), " "), _number(digest, start, len(parts)).cast("int"))
    return F.initcap(F.concat(pick(closed, 13), pick(open_, 25), pick(closed, 37), pick(ENDS[form].split(), 49)))


def _second_name(script: str, rank: Column) -> Column:
    """A name with a syllable for each digit of a rank, another for every rank."""
    starts, vowels, _ = SYLLABLES[script]
    syllables = F.array(*[F.lit(a + vowels.split()[i % 5]) for i, a in enumerate(starts.split()[:10])])
    return F.initcap(F.array_join(F.transform(F.split(rank.cast("string"), ""), lambda d: F.get(syllables, d.cast("int"))), ""))


def _other_initial(letter: Column, key: str) -> Column:
    """Another letter of the same alphabet for each letter.  The key puts every
    alphabet in an order; the next letter in it is taken."""
    ranges = [(0x41, 0x5B), (0xC0, 0xDF), (0x391, 0x3AA), (0x410, 0x430)]
    letters, others = "", ""
    for first, end in ranges:
        order = sorted((chr(c) for c in range(first, end) if chr(c).isalpha()), key=lambda c: sha256(f"{key}\x01{c}".encode()).digest())
        letters, others = letters + "".join(order), others + "".join(order[1:] + order[:1])
    return F.translate(letter, letters + letters.lower(), others + others.lower())


def _kind(mention: Column) -> Column:
    kind = F.lit(None)
    for name in ("name", "card", "ssn", "phone", "ip", "mail"):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _entities(mentions: DataFrame) -> DataFrame:
    """(mention, kind, place, part, form, entity): what a mention means.

    A name has a row for each of its parts.  The entity is null for initials and
    for small words inside a name.  ``form`` is the kind of name, or those digits
    of a phone number that the surrogate keeps."""
    mention, part = F.col("mention"), F.col("part")
    country = F.regexp_extract(mention, r"^\+\d{1,3}(?=[ .(-])|^\(?0[1-9]", 0)
    words = F.split(F.regexp_replace(mention, f"^{_ADDRESS}", ""), _BLANK)
    runs = lambda word, i: F.transform(F.regexp_extract_all(word, F.lit(f"{_LETTERS}+"), F.lit(0)), lambda run: F.struct(run.alias("part"), (i == F.size(words) - 1).alias("family")))
    whole = F.array(F.struct(mention.alias("part"), F.lit(False).alias("family")))
    parts = mentions.withColumn("kind", _kind(mention)).select("mention", "kind", F.posexplode(F.when(F.col("kind") == "name", F.flatten(F.transform(words, runs))).otherwise(whole)).alias("place", "of"))
    entity = (
        F.when(F.col("kind") == "mail", F.lower(part))
        .when(F.col("kind") == "ip", part)
        .when(F.col("kind") == "name", F.when((F.length(part) > 1) & ~part.isin(PARTICLES), F.lower(part)))
        .otherwise(F.regexp_replace(part, r"\D", ""))
    )
    gender = F.when(mention.rlike(f"^(?:{'|'.join(TITLES['f'])})(?!\\p{{L}})"), "f").otherwise("m")
    script = F.when(part.rlike(r"\p{IsCyrillic}"), "cyrillic").when(part.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    # Latin family names are the same for women and men.
    name = F.concat_ws("-", script, F.when(~F.col("family") | (script != "latin"), gender), F.when(F.col("family"), "family"))
    form = F.when(F.col("kind") == "name", name).when(F.col("kind") == "phone", F.regexp_replace(country, r"\D", "")).otherwise("")
    return parts.select("mention", "kind", "place", "of.*").select("mention", "kind", "place", "part", form.alias("form"), entity.alias("entity"))


def _draft(digest: Column) -> Column:
    """The surrogate before ranks are looked at; equal drafts collide."""
    digits = F.concat(*[F.lpad(_number(digest, 1 + 12 * i, 10**9).cast("string"), 9, "0") for i in range(2)])
    size = F.length("entity") - F.length("form")
    draft = (
        F.when(F.col("kind") == "mail", F.concat(F.lower(_made_name("latin-family", digest)), F.lit("."), F.lpad(_number(digest, 13, 10**6).cast("string"), 6, "0")))
        # Addresses from 240 on are reserved and belong to nobody.
        .when(F.col("kind") == "ip", F.concat_ws(".", _number(digest, 1, 15) + 240, _number(digest, 13, 256), _number(digest, 25, 256)))
        # The last four digits are left to the rank.
        .when(F.col("kind") != "name", F.concat("form", F.expr("substr(digits, 1, greatest(size - 4, 0))")))
    )
    for form in ENDS:
        draft = F.when((F.col("kind") == "name") & (F.col("form") == form), _made_name(form, digest)).otherwise(draft)
    return digits, size, draft


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, form, entity, surrogate) with one surrogate per distinct entity."""
    digest = F.sha2(F.concat_ws("\x01", F.lit(key), "kind", "form", "entity"), 256)
    digits, size, _ = _draft(F.col("digest"))
    drafted = entities.select("kind", "form", "entity").distinct().withColumn("digest", digest)
    drafted = drafted.withColumns({"digits": digits, "size": size}).withColumn("draft", _draft(F.col("digest"))[2])
    rank = F.row_number().over(W.partitionBy("kind", "draft").orderBy("digest")) - 1
    start = _number(F.sha2(F.concat_ws("\x01", F.lit(key), "draft"), 256), 1, 10_000)
    ranked = drafted.withColumns({"rank": rank, "start": start})
    more = lambda most: F.when(F.col("rank") >= most, F.concat(F.lit("-"), F.floor(F.col("rank") / most).cast("string"))).otherwise("")
    # Names with one draft, which are few, get a second name.
    second = F.lit("")
    for script in SYLLABLES:
        second = F.when(F.startswith("form", F.lit(script)), _second_name(script, F.col("rank"))).otherwise(second)
    return ranked.select(
        "kind",
        "form",
        "entity",
        F.when(F.col("kind") == "mail", F.concat("draft", more(1), F.lit("@post.example")))
        .when(F.col("kind") == "ip", F.concat("draft", F.lit("."), ((F.col("start") + F.col("rank")) % 256).cast("string"), more(256)))
        .when(F.col("kind") == "name", F.when(F.col("rank") > 0, F.concat_ws("-", "draft", second)).otherwise(F.col("draft")))
        .otherwise(F.concat("draft", F.lpad(((F.col("start") + F.col("rank")) % 10_000).cast("string"), 4, "0"), more(10_000)))
        .alias("surrogate"),
    )


def _as_written(mention: Column, surrogate: Column) -> Column:
    """The digits of a surrogate in the places that the mention's digits have."""
    places = F.split(mention, r"\d", -1)
    digits = F.split(F.substring_index(surrogate, "-", 1), "")
    more = F.regexp_extract(surrogate, r"-\d+$", 0)
    return F.concat(F.array_join(F.zip_with(places, digits, lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), ""), more)


def surrogate_key(documents: DataFrame) -> str:
    """The key set as ``spark.luftgeld.surrogateKey``.  Without one, a key is made of
    all texts: runs over the same documents agree, and nobody without these texts
    can tell which surrogate a guessed name would get."""
    key = documents.sparkSession.conf.get(KEY_SETTING, None)
    if key:
        return key
    marks = documents.agg(*[F.sum(F.xxhash64(F.lit(i), "text").cast("decimal(20,0)")) for i in range(3)]).first()
    return sha256(repr(tuple(marks)).encode()).hexdigest()


def _replacements(entities: DataFrame, key: str) -> DataFrame:
    """(mention, replacement) for every mention."""
    part, surrogate = F.col("part"), F.col("surrogate")
    cased = F.when(part == F.upper(part), F.upper(surrogate)).otherwise(surrogate)
    kept = F.when(part.isin(PARTICLES), part).otherwise(_other_initial(part, key))
    piece = F.when(F.col("kind").isin("mail", "ip"), surrogate).when(F.col("kind") == "name", F.coalesce(cased, kept)).otherwise(_as_written(part, surrogate))
    found = surrogates(entities.where("entity is not null"), key)
    pieces = F.sort_array(F.collect_list(F.struct("place", piece.alias("text"))))["text"]
    whole = entities.join(found, ["kind", "form", "entity"], "left").groupBy("mention", "kind").agg(pieces.alias("pieces"))
    address = F.regexp_extract("mention", f"^{_ADDRESS}", 0)
    between = F.split(F.substring(F.col("mention"), F.length(address) + 1, F.length("mention")), f"{_LETTERS}+", -1)
    name = F.concat(address, F.array_join(F.zip_with(between, "pieces", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
    return whole.select("mention", F.when(F.col("kind") == "name", name).otherwise(F.get("pieces", F.lit(0))).alias("replacement"))


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in the column text; all else stays as it is.

    Texts without personal data, empty and null texts are returned unchanged.
    Equal texts get equal results, whatever their ids.  ``key`` decides the
    surrogates: keep it secret and use one key where results are to match.

    All capitalised words that follow a title count as its name."""
    own_key, own_map = free_names(documents, "_text_key", "_surrogates")
    text_key = F.unhex(F.md5("text"))
    inside = F.when(_may_hold_entities(), F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))))
    # The outer form keeps Spark from searching a second time for a filter.
    found = documents.select(text_key.alias("text_key"), F.explode_outer(inside).alias("mention"))
    mentions = written(found.where("mention is not null").distinct(), "mentions")
    entities = written(_entities(mentions.select("mention").distinct()), "entities")
    by_text = mentions.join(_replacements(entities, key), "mention").groupBy(F.col("text_key").alias(own_key)).agg(F.map_from_entries(F.collect_list(F.struct("mention", "replacement"))).alias(own_map))
    between, inside = F.split("text", ENTITY, -1), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    parts = F.zip_with(between, inside, lambda a, b: F.concat(a, F.coalesce(F.element_at(own_map, b), F.lit(""))))
    text = F.when(F.col(own_map).isNotNull(), F.array_join(parts, "")).otherwise(F.col("text"))
    joined = documents.join(by_text, text_key == F.col(own_key), "left")
    return joined.select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns])


def surrogate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed document with surrogates for the personal data in it."""
    documents = read_table(spark, folder, "documents")
    return with_surrogates(documents, surrogate_key(documents))
