"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths run
over the bytes of a window, each keeps its largest response, and a softmax
layer turns these into language probabilities; a text has the mean of its
windows.  The network is trained with numpy on the driver, on one window each
of a bounded sample of labelled documents, and applied to whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from luftgeld.llm.tables import free_names, read_table

# The classifier is fitted on about this many labelled documents per language.
SAMPLE_PER_LANGUAGE = 2000
WINDOW = 256
WIDTHS = (2, 4)
FILTERS = 8
STEPS, BATCH, RATE = 900, 64, 0.05
UNKNOWN = "und"

# A-Z as a-z; digits, punctuation and control characters as a space.
_CODES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def windows_of(text: str) -> np.ndarray:
    """The bytes of a text in rows of WINDOW, the last filled with spaces."""
    data = _CODES[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    rows = np.full((max(1, -(-len(data) // WINDOW)), WINDOW), 32, np.uint8)
    rows.ravel()[: len(data)] = data
    return rows


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 1) -> dict:
    """Fit the network by Adagrad on the first window of each text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x = np.concatenate([windows_of(t)[:1] for t in texts])
    y = np.searchsorted(languages, labels)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)
    seen = [np.full_like(p, 1e-6) for p in (*filters, dense)]
    for _ in range(STEPS if len(languages) > 1 else 0):
        pick = rng.integers(0, len(x), BATCH)
        batch = x[pick]
        pooled, at = [], []
        for width, f in zip(WIDTHS, filters):
            out = sum(f[i][batch[:, i : WINDOW - width + 1 + i]] for i in range(width))
            at.append(out.argmax(axis=1))
            pooled.append(out.max(axis=1))
        hidden = np.concatenate([*pooled, np.ones((BATCH, 1), np.float32)], axis=1)
        active = np.maximum(hidden, 0)
        error = _softmax(active @ dense)
        error[np.arange(BATCH), y[pick]] -= 1
        error /= BATCH
        back = (error @ dense.T) * (hidden > 0)
        changes = []
        for k, (width, f) in enumerate(zip(WIDTHS, filters)):
            change = np.zeros_like(f)
            for i in range(width):
                letters = np.take_along_axis(batch, at[k] + i, axis=1)
                np.add.at(change[i], (letters, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
            changes.append(change)
        for p, s, change in zip((*filters, dense), seen, (*changes, active.T @ error)):
            s += change**2
            p -= RATE * change / np.sqrt(s)
    # Two neighbouring bytes are looked up at once when the network is applied.
    pairs = [[(f[i][:, None] + f[i + 1][None]).reshape(-1, FILTERS) for i in range(0, len(f), 2)] for f in filters]
    return {"languages": languages, "pairs": pairs, "dense": dense}


def _largest(responses: np.ndarray) -> np.ndarray:
    """The maximum over the positions, by halves; ten times as fast as max(axis=1)."""
    while (n := responses.shape[1]) > 1:
        half = (n + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, n - half :])
    return responses[:, 0]


def probabilities(model: dict, rows: np.ndarray, block: int = 64) -> np.ndarray:
    """Language probabilities of each window."""
    found = []
    for start in range(0, len(rows), block):
        part = rows[start : start + block].astype(np.intp)
        two = (part[:, :-1] << 8) | part[:, 1:]
        pooled = []
        for width, tables in zip(WIDTHS, model["pairs"]):
            n = WINDOW - width + 1
            out = np.take(tables[0], two[:, :n], axis=0)
            for i, table in enumerate(tables[1:], 1):
                out += np.take(table, two[:, 2 * i : n + 2 * i], axis=0)
            pooled.append(_largest(out))
        hidden = np.concatenate([*pooled, np.ones((len(part), 1), np.float32)], axis=1)
        found.append(_softmax(np.maximum(hidden, 0) @ model["dense"]))
    return np.concatenate(found)


def _predict(model):
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = model.value
        for batch in batches:
            languages, scores = [], []
            for text in batch:
                if text is None:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                rows = windows_of(text)
                letters = (rows != 32).sum(axis=1) + 1e-9
                mean = (probabilities(network, rows) * letters[:, None]).sum(axis=0) / letters.sum()
                languages.append(network["languages"][int(mean.argmax())])
                scores.append(min(1.0, float(mean.max())))
            yield pd.DataFrame({"lang": languages, "score": scores})

    return predict


def held_out():
    """Whether a document is kept from training: a fifth of all ids.  One without
    an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """One passage each of about ``per_language`` labelled documents of every
    language, chosen by a hash of the id, so that runs agree."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "lang": []})
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)]), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    start = (place % F.greatest(F.length("text") - WINDOW, F.lit(1)) + 1).cast("int")
    chosen = labelled.where(place < share * 1_000_003).select(F.col("text").substr(start, F.lit(WINDOW)).alias("text"), "lang")
    # Repeated rows give the same passage and count once, so that the bound holds.
    return chosen.distinct().toPandas().sort_values(["lang", "text"])


def with_language(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Add lang_pred and score (0 to 1), learned from text and lang of the
    documents that are not held out.

    Null texts and texts without a letter get ``und`` with score 0, and so
    does every text if there is nothing to learn from."""
    sample = training_sample(documents, per_language)
    if sample.empty:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    model = documents.sparkSession.sparkContext.broadcast(train(list(sample["text"]), list(sample["lang"])))
    predict = F.pandas_udf(_predict(model), "lang string, score double")
    found = predict(F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    language, = free_names(documents, "_language")
    return documents.withColumn(language, found).select(
        *documents.columns, F.col(f"{language}.lang").alias("lang_pred"), F.col(f"{language}.score").alias("score")
    )


def in_known_language(documents: DataFrame) -> DataFrame:
    """Keep the documents whose text has a language, with all columns."""
    found = with_language(documents.select(F.struct("*").alias("_row"), "doc_id", "text", "lang"))
    return found.where(F.col("lang_pred") != UNKNOWN).select("_row.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every landed document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return with_language(documents).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
