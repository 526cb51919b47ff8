"""Document quality by hierarchical empirical Bayes.

Two logistic models, fitted to labelled documents, give each text's own
evidence: that it reads like good prose and that it is not toxic.  Sites add
what single texts cannot show.  Grouped sums give each host's and each
path's mean evidence; a host is shrunk toward the global mean and a path
toward its host, by prior strengths estimated from how much hosts and paths
really differ, so a site with few documents says little.  A document's score
combines its own evidence with the posterior of its path, computed without
the document itself.

A null text counts as empty, null hosts and paths are groups of their own,
and repeated rows are scored each.  Labels with a null or unknown document
are ignored, and with fewer than two classes of labels every document is
kept.  The evidence models are fitted to at most ``LABELLED_ROWS`` labelled
documents, chosen by a hash of their id; everything else covers all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, stored, utf8
from tidemark.llm.decontamination import words
from tidemark.sources.tables import load

LABELLED_ROWS = 10_000
LEXICON_WORDS = 500
#: A word enters a lexicon when its texts lean this many standard errors toward the target.
LEXICON_SIGMAS = 4.0
MIN_QUALITY = 0.5
TARGETS = ("poor", "toxic")


def text_features(text: bytes, lexicons: list[dict[bytes, float]]) -> np.ndarray:
    """Byte frequencies, word repetition and length, and for each lexicon the
    summed weight of its words that occur, against the spread that a text of
    so many words shows by chance."""
    found = words(text)
    distinct = set(found)
    histogram = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(1, len(text)))
    shape = [
        len(distinct) / max(1, len(found)) ** 0.9,
        sum(map(len, distinct)) / max(1, len(distinct)) / 10,
        np.log1p(len(found)) / 5,
        1.0,
    ]
    return np.concatenate((histogram, shape, [sum(x[w] for w in distinct & x.keys()) / np.sqrt(1 + len(distinct) / 25) for x in lexicons]))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-6)) @ x + ridge * np.eye(len(weights)), slope)
    return weights


def _surprise(found: Column, expected: Column) -> Column:
    """One count's part of a log-likelihood ratio."""
    return F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)


def _lexicons(sample: DataFrame) -> list[dict[bytes, float]]:
    """For each target, the words whose presence speaks for it."""

    def occurring(batches):
        for batch in batches:
            found = [list(set(words(t.as_py()))) for t in batch.column("text")]
            sizes = [len(w) for w in found]
            columns = [pa.array(np.repeat(np.asarray(batch.column(t)), sizes)) for t in TARGETS]
            yield pa.RecordBatch.from_arrays([pa.array([w for ws in found for w in ws], pa.binary()), *columns], ["word", *TARGETS])

    # Copies of a text are one piece of evidence, not many.
    texts = sample.groupBy("text").agg(*(F.max(t).alias(t) for t in TARGETS))
    counts = map_batches(texts, occurring, "word binary, poor long, toxic long")
    counts = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).where("n > 2"), "words")
    totals = texts.agg(F.count(F.lit(1)).alias("n"), *(F.sum(t).alias(t) for t in TARGETS)).first()
    out = []
    for target in TARGETS:
        inside, outside, share = F.col(target), F.col("n") - F.col(target), totals[target] / max(1, totals["n"])
        odds = F.log((inside + 0.5) / (totals[target] + 1)) - F.log((outside + 0.5) / (totals["n"] - totals[target] + 1))
        # The likelihood ratio also ranks words that never occur outside the target, where a standard error means little.
        surprise = _surprise(inside, F.col("n") * share) + _surprise(outside, F.col("n") * (1 - share))
        best = counts.select("word", odds.alias("odds"), F.sqrt(F.greatest(2 * surprise, F.lit(0.0))).alias("sigmas"))
        best = best.where((F.col("odds") > 0) & (F.col("sigmas") > LEXICON_SIGMAS)).orderBy(F.desc("sigmas"), "word").limit(LEXICON_WORDS)
        out.append({bytes(r.word): r.odds for r in best.collect()})
    return out


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled_rows: int = LABELLED_ROWS):
    """The lexicons and one weight vector per target; a target that the labels
    don't tell apart has None.  ``labels`` has the id, ``quality`` (1 is good)
    and ``toxic`` (1 is toxic)."""
    chosen = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        (1 - F.min("quality")).cast("long").alias("poor"), F.max("toxic").cast("long").alias("toxic")
    )
    chosen = F.broadcast(chosen.na.fill(0).orderBy(F.xxhash64("id"), "id").limit(labelled_rows))
    texts = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"))
    sample = stored(texts.join(chosen, "id").select("text", *TARGETS), "labelled")
    if sample.isEmpty():
        return [{} for _ in TARGETS], [None for _ in TARGETS]
    lexicons = _lexicons(sample)

    def features(batches):
        for batch in batches:
            rows = [text_features(t.as_py(), lexicons).astype("<f4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), *batch.columns[1:]], ["x", *TARGETS])

    rows = map_batches(sample, features, "x binary, poor long, toxic long").collect()
    x = np.frombuffer(b"".join(bytes(r.x) for r in rows), "<f4").reshape(len(rows), -1).astype(float)
    targets = [np.array([r[t] for r in rows], float) for t in TARGETS]
    return lexicons, [fit_logistic(x, y) if 0 < y.sum() < len(y) else None for y in targets]


def document_evidence(docs: DataFrame, model, id_col: str, text_col: str, host: Column, path: Column) -> DataFrame:
    """``(id, host, path, own)``: the probability that a text is good and not toxic."""
    lexicons, weights = model

    def run(batches):
        for batch in batches:
            own = []
            for text in batch.column("text"):
                x = text_features(text.as_py(), lexicons)
                own.append(np.prod([1 / (1 + np.exp(np.clip(x @ w, -30, 30))) for w in weights if w is not None]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(own, pa.float64())], ["id", "host", "path", "own"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"), utf8(F.col(text_col)).alias("text"))
    return map_batches(rows, run, f"id {kind}, host string, path string, own double")


def _strength(groups: DataFrame, mean: Column) -> float:
    """The prior's weight in documents, from how far group means scatter
    around ``mean`` beyond what their sizes explain."""
    spread = F.col("total") / F.col("n") - mean
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * spread * spread).alias("between"),
        F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("n")).alias("within"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
    ).first()
    if not row["groups"] or row["n"] <= row["groups"]:
        return 10.0
    within = max(row["within"] / (row["n"] - row["groups"]), 1e-9)
    between = max((row["between"] - row["groups"] * within) / row["n"], 1e-9)
    return float(min(max(within / between, 1.0), 1e4))


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """Add ``site``, the expected quality of the row's path without the row
    itself, and ``overall``, the global mean."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("own").alias("total"), F.sum(F.col("own") * F.col("own")).alias("squares")]
    paths = stored(evidence.groupBy("host", "path").agg(*sums), "paths")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    overall = hosts.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    weight = _strength(hosts, F.lit(overall))
    hosts = hosts.select(
        F.col("host").alias("of"), ((F.col("total") + weight * overall) / (F.col("n") + weight)).alias("host_quality")
    )
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    weight = _strength(paths, F.col("host_quality"))
    paths = paths.select(F.col("host").alias("h"), F.col("path").alias("p"), "n", "total", "host_quality")
    site = (F.col("total") - F.col("own") + weight * F.col("host_quality")) / (F.col("n") - 1 + weight)
    same = F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p"))
    return evidence.join(paths, same).select(*evidence.columns, site.alias("site"), F.lit(overall).alias("overall"))


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(p / (1 - p))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """One row per document: ``id``, its ``own`` evidence, the ``site``
    posterior, the combined ``quality`` and whether it is ``kept``."""
    model = fit_evidence(docs, labels, id_col, text_col)
    evidence = stored(document_evidence(docs, model, id_col, text_col, host, path), "evidence")
    score = 1 / (1 + F.exp(-(_logit(F.col("own")) + _logit(F.col("site")) - _logit(F.col("overall")))))
    scored = site_posteriors(evidence).select("id", "own", "site", score.alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= min_quality)


def drop_poor_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows whose document is kept.  Rows that share an id go
    together, and only if all of them are poor; rows without an id stay."""
    scores = quality_scores(docs, labels, host, path, id_col, text_col)
    gone = scores.groupBy(F.col("id").alias(id_col)).agg(F.max("kept").alias("any")).where("not any").select(id_col)
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of each document, with its source as host and the source's
    language section as path."""
    docs, labels = load(spark, table_dir, "documents"), load(spark, table_dir, "labels")
    return quality_scores(docs, labels, F.col("source"), F.col("lang")).withColumnRenamed("id", "doc_id")
