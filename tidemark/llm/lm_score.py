"""Log-probabilities of texts under a log-bilinear neural model.

Tokens are words (runs without ASCII white space, A-Z lower-cased) and one
end token per text.  Word counts are gathered over all training texts.  Every
word with at least ``least_count`` occurrences is a symbol with vectors of its
own; their number grows with the root of the corpus.  Rarer words share
``TAIL_SYMBOLS`` symbols by their last letters; inside such a symbol a word
has its share of the symbol's counts, with half a count left for new words.

The model sums the vectors of the ``CONTEXT`` symbols before a token, weighted
by position.  From that it predicts the token's class, then its family within
the class, then its symbol within the family.  The most frequent words are
classes of their own and the shared symbols form one class; the other words are
sorted by their last letters and cut into families, and these into classes, so
that a token costs about the cube root of the number of words.

It is trained in NumPy by noise-contrastive estimation at all three levels,
where each batch shares its noise classes and tokens of one group share the
noise from that group.  Training texts are split into ``ROUNDS`` parts; in each
round every task trains on its share of one part, and each symbol's parameters
are averaged by how often the tasks met it.  Scoring takes a softmax over all
classes, one over the families of the token's class and one over the symbols of
its family, so the probabilities are normalised.

Symbols' counts are broadcast; rarer words are joined with the count table.

A null text counts as empty and a null id as an empty one; repeated rows are
scored each.  Without training texts every token is new to the model.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, shared, stored, utf8
from tidemark.sources.tables import load

OWN_CLASSES, TAIL_SYMBOLS = 128, 64
CONTEXT, WIDTH = 4, 16
NOISE, WORD_NOISE, BATCH, RATE, ROUNDS = 32, 5, 8192, 0.1, 3
#: Tokens whose classes are scored at once, so that scores fit a processor's
#: cache, and tokens sorted by family at once.
SCORED, SORTED = 256, 262_144
#: Tokens a task counts at once.
COUNTED = 4_000_000


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts, one after the other, and how many each has.
    The end token is empty, which no word is."""
    ended = pc.binary_join_element_wise(texts, pa.scalar(b" ", texts.type), pa.scalar(b"", texts.type))
    split = pc.ascii_split_whitespace(pc.ascii_lower(ended.view(pa.string())))
    found, ends = split.flatten().view(pa.binary()), split.offsets.to_numpy()
    # Leading white space leaves an empty piece, too.
    wanted = pc.binary_length(found).to_numpy() > 0
    wanted[ends[1:] - 1] = True
    return found.filter(pa.array(wanted)), np.add.reduceat(wanted, ends[:-1], dtype=np.int64)


def tail_symbol(word: bytes) -> int:
    """Which of the shared symbols a rare word belongs to."""
    return zlib.crc32(word[-3:]) % TAIL_SYMBOLS


def least_count(total: int) -> int:
    """How often a word must occur among ``total`` tokens to be a symbol."""
    return max(5, math.isqrt(total) // 100)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows of ``text``."""

    def packed(held: list[pa.Array]) -> pa.RecordBatch:
        counts = pa.chunked_array(held, pa.binary()).value_counts()
        return pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["word", "n"])

    def run(batches):
        held = []
        for batch in batches:
            if batch.num_rows:
                held.append(tokens(batch.column(0))[0])
            if sum(map(len, held)) > COUNTED:
                yield packed(held)
                held = []
        yield packed(held)

    return map_batches(texts.select("text"), run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Level:
    """Choices that are dealt into groups of neighbours."""

    def __init__(self, starts: list[int], mass: np.ndarray) -> None:
        #: The first choice of each group, and the end of the last.
        self.starts = np.array(starts, np.int64)
        self.sizes = np.diff(self.starts)
        self.group_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.mass = np.add.reduceat(mass, self.starts[:-1])
        self.share_logs = np.log(mass / self.mass[self.group_of]).astype(np.float32)
        #: Sums of the mass before each choice, to draw noise from.
        self.sums = np.concatenate(([0.0], np.cumsum(mass)))

    def noise(self, groups: np.ndarray, draws: int, random: np.random.Generator) -> np.ndarray:
        """``draws`` rows with a choice from each group, in proportion to mass."""
        first, end = self.starts[groups], self.starts[groups + 1]
        at = self.sums[first] + random.random((draws, len(groups))) * (self.sums[end] - self.sums[first])
        return np.clip(np.searchsorted(self.sums, at, side="right") - 1, first, end - 1)


class Vocabulary:
    """What tasks need to know about words: the symbols, their counts, families
    and classes, and the totals of the shared symbols."""

    def __init__(self, words: list[tuple[bytes, int]], tail: dict[int, tuple[int, int]], total: int, distinct: int) -> None:
        words = sorted(words, key=lambda w: (-w[1], w[0]))
        words[OWN_CLASSES:] = sorted(words[OWN_CLASSES:], key=lambda w: w[0][::-1])
        self.known = pa.array([w for w, _ in words], pa.binary())
        self.words, self.total, self.distinct = len(words), total, distinct
        self.symbols = self.words + TAIL_SYMBOLS
        counts = np.array([n for _, n in words], float)
        shared_by = np.array([tail.get(i, (0, 0)) for i in range(TAIL_SYMBOLS)], float)
        #: For each symbol, the log10 of a frequent word's count.
        self.count_logs = np.concatenate((np.log10(counts + 0.5), np.zeros(TAIL_SYMBOLS)))
        #: For each symbol, the log10 of the denominator of its rare words.
        self.tail_logs = np.concatenate((np.zeros(self.words), np.log10(shared_by[:, 0] + 0.5 * (shared_by[:, 1] + 1))))
        mass = np.concatenate((counts, shared_by[:, 0])) + 1
        own, size = min(OWN_CLASSES, self.words), max(8, round((2 * self.words) ** (1 / 3)))
        self.families = Level([*range(own), *range(own, self.words, size), *range(self.words, self.symbols + 1)], mass)
        families = len(self.families.sizes)
        self.classes = Level([*range(own), *range(own, families - TAIL_SYMBOLS, size), families - TAIL_SYMBOLS, families], self.families.mass)
        self.noise = self.classes.mass / self.classes.mass.sum()

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The symbols of all texts' tokens, how many each text has, and the rare words."""
        found, lengths = tokens(texts)
        symbols = pc.index_in(found, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        rare = found.filter(pa.array(symbols < 0))
        symbols[symbols < 0] = [self.words + tail_symbol(w) for w in rare.to_pylist()]
        return symbols, lengths, rare

    def texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """The symbols of each text in the first column."""
        for batch in batches:
            if batch.num_rows:
                symbols, lengths, _ = self.read(batch.column(0))
                yield from np.split(symbols, np.cumsum(lengths)[:-1])


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the words that are symbols and sum up the rest."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    least = least_count(total)
    words = counts.where(F.col("n") >= least).toArrow()

    def classes(batches):
        for batch in batches:
            found = [tail_symbol(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch.column(1)], ["symbol", "n"])

    tail = map_batches(counts.where(F.col("n") < least), classes, "symbol long, n long")
    tail = tail.groupBy("symbol").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
    known = list(zip(words["word"].to_pylist(), words["n"].to_pylist()))
    return Vocabulary(known, {r.symbol: (r.n, r.words) for r in tail.collect()}, total, distinct)


class LogBilinear:
    """Parameters in the rows of one table: for each symbol (one more for the
    place before a text) its context vector, output vector and bias, then for
    each family and each class an output vector and bias, then the position
    weights.  Biases add to the logarithms of the plain shares."""

    def __init__(self, vocabulary: Vocabulary, table: np.ndarray | None = None) -> None:
        self.vocabulary = vocabulary
        symbols = vocabulary.symbols + 1
        families = symbols + len(vocabulary.families.sizes)
        classes = families + len(vocabulary.classes.sizes)
        if table is None:
            table = np.zeros((classes + CONTEXT, 2 * WIDTH + 1), np.float32)
            table[families:classes, WIDTH:-1] = np.random.default_rng(0).normal(0, 0.1, (classes - families, WIDTH))
            table[-CONTEXT:, :WIDTH] = 1 / CONTEXT
        wide, narrow = slice(WIDTH, None), slice(WIDTH)
        self.places = {
            "context": (slice(symbols), narrow),
            "output": (slice(symbols), wide),
            "families": (slice(symbols, families), wide),
            "classes": (slice(families, classes), wide),
            "position": (slice(classes, None), narrow),
        }
        # Rows are picked faster from tables of their own.
        self.context, self.output, self.families, self.classes, self.position = (table[at].copy() for at in self.places.values())
        self.shape = table.shape

    def table(self) -> np.ndarray:
        """All parameters in one table."""
        table = np.zeros(self.shape, np.float32)
        for name, at in self.places.items():
            table[at] = getattr(self, name)
        return table

    def start_training(self) -> None:
        """Set up what only training needs."""
        self.squares = [np.full(v.shape, 0.1, np.float32) for v in (self.context, self.output, self.families)]
        self.dense_squares = [np.full(v.shape, 1e-3, np.float32) for v in (self.classes, self.position)]

    def rows_met(self, line: np.ndarray) -> np.ndarray:
        """The table's rows that belong to single tokens of a line."""
        words = self.vocabulary
        return np.concatenate((line, words.symbols + 1 + words.families.group_of[line[line != words.symbols]]))

    def predicted(self, vectors: np.ndarray) -> np.ndarray:
        """From the context vectors of a line of symbols, the predicted vector
        of each place after the first ``CONTEXT``, and a one for the bias."""
        places = len(vectors) - CONTEXT
        out = np.ones((places, WIDTH + 1), np.float32)
        out[:, :-1] = vectors[:places] * self.position[0]
        for i in range(1, CONTEXT):
            out[:, :-1] += vectors[i : i + places] * self.position[i]
        return out

    def train(self, line: np.ndarray, random: np.random.Generator) -> None:
        """One step of noise-contrastive estimation."""
        words, vectors = self.vocabulary, self.context.take(line, axis=0)
        places = np.flatnonzero(line[CONTEXT:] != words.symbols)
        # Sorted symbols bring those of one family, and of one class, together.
        places = places[np.argsort(line[places + CONTEXT])]
        target, predicted = line[places + CONTEXT], self.predicted(vectors).take(places, axis=0)
        family = words.families.group_of[target]
        kind = words.classes.group_of[family]

        noise = random.choice(len(words.noise), NOISE, p=words.noise)
        real = self.classes.take(kind, axis=0)
        real_slope = -_sigmoid(np.float32(np.log(NOISE)) - np.einsum("ij,ij->i", predicted, real))
        fake_slope = _sigmoid(predicted @ self.classes[noise].T - np.float32(np.log(NOISE)))
        back = real_slope[:, None] * real + fake_slope @ self.classes[noise]
        classes, runs = np.zeros_like(self.classes), _runs(kind)
        classes[kind[runs]] = np.add.reduceat(real_slope[:, None] * predicted, runs)
        np.add.at(classes, noise, fake_slope.T @ predicted)

        self._train_choices(words.classes, self.families, self.squares[2], predicted, family, back, random)
        self._train_choices(words.families, self.output, self.squares[1], predicted, target, back, random)

        slope = np.zeros((len(line) - CONTEXT, WIDTH), np.float32)
        slope[places] = back[:, :-1]
        position = np.array([np.einsum("ij,ij->j", slope, vectors[i : i + len(slope)]) for i in range(CONTEXT)])
        slopes = np.zeros_like(vectors)
        for i in range(CONTEXT):
            slopes[i : i + len(slope)] += slope * self.position[i]
        self._step(self.context, self.squares[0], line, slopes)
        for value, squares, slope in zip((self.classes, self.position), self.dense_squares, (classes, position)):
            slope = (slope / len(target)).astype(np.float32)
            squares += slope * slope
            value -= RATE * slope / np.sqrt(squares)

    def _train_choices(
        self,
        level: Level,
        outputs: np.ndarray,
        squares: np.ndarray,
        predicted: np.ndarray,
        right: np.ndarray,
        back: np.ndarray,
        random: np.random.Generator,
    ) -> None:
        """Tell the right choices, which are sorted, from noise of their groups;
        tokens of one group share it.  Adds the slopes of ``predicted`` to ``back``."""
        group = level.group_of[right]
        open_ = np.flatnonzero(level.sizes[group] > 1)
        if not len(open_):
            return
        group, right, predicted = group[open_], right[open_], predicted[open_]
        runs = _runs(group)
        run = np.repeat(np.arange(len(runs)), np.diff(runs, append=len(group)))
        real, shift = outputs.take(right, axis=0), np.float32(np.log(WORD_NOISE))
        slope = -_sigmoid(shift - np.einsum("ij,ij->i", predicted, real))[:, None]
        total, rows, slopes = slope * real, [right], [slope * predicted]
        for chosen in level.noise(group[runs], WORD_NOISE, random):
            fake = outputs.take(chosen, axis=0).take(run, axis=0)
            slope = _sigmoid(np.einsum("ij,ij->i", predicted, fake) - shift)[:, None]
            total += slope * fake
            rows.append(chosen)
            slopes.append(np.add.reduceat(slope * predicted, runs))
        back[open_] += total
        self._step(outputs, squares, np.concatenate(rows), np.concatenate(slopes))

    def _step(self, value: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Change the given rows, each once, by the sum of its slopes."""
        order = np.argsort(rows)
        rows = rows[order]
        runs = _runs(rows)
        rows, slope = rows[runs], np.add.reduceat(slopes.take(order, axis=0), runs)
        total = squares.take(rows, axis=0) + slope * slope
        squares[rows] = total
        value[rows] -= RATE * slope / np.sqrt(total)

    def log_probabilities(self, line: np.ndarray) -> np.ndarray:
        """Natural log-probabilities of a line's tokens, normalised over all symbols."""
        words = self.vocabulary
        places = np.flatnonzero(line[CONTEXT:] != words.symbols)
        target, predicted = line[places + CONTEXT], self.predicted(self.context.take(line, axis=0)).take(places, axis=0)
        family, found = words.families.group_of[target], np.zeros(len(target))
        kind, classes = words.classes.group_of[family], _with_bias(self.classes, np.log(words.noise))
        for at in range(0, len(target), SCORED):
            part = slice(at, at + SCORED)
            found[part] = _log_softmax(predicted[part], classes, kind[part])
        order = np.argsort(target)
        for level, outputs, right in ((words.classes, self.families, family), (words.families, self.output, target)):
            ends = np.searchsorted(level.group_of[right[order]], np.arange(len(level.sizes) + 1))
            for group in np.flatnonzero((level.sizes > 1) & (np.diff(ends) > 0)).tolist():
                first, end = level.starts[group], level.starts[group + 1]
                choices = _with_bias(outputs[first:end], level.share_logs[first:end])
                for at in range(ends[group], ends[group + 1], 8 * SCORED):
                    part = order[at : min(at + 8 * SCORED, ends[group + 1])]
                    found[part] += _log_softmax(predicted[part], choices, right[part] - first)
        return found


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    out = np.clip(x, -60, 60)
    np.exp(np.negative(out, out=out), out=out)
    out += 1
    return np.reciprocal(out, out=out)


def _with_bias(vectors: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Output vectors as columns, with the logarithms added to their biases."""
    out = vectors.T.copy()
    out[-1] += logs
    return out


def _log_softmax(predicted: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen output's log-probability for each predicted vector."""
    scores = predicted @ outputs
    picked = scores[np.arange(len(chosen)), chosen]
    most = scores.max()
    if most > 60 or picked.min() < -60:
        # Scores this far apart need each row's greatest taken off first.
        scores -= (most := scores.max(axis=1))[:, None]
        picked = picked - most
    np.exp(scores, out=scores)
    return picked - np.log(scores.sum(axis=1))


def _line(texts: list[np.ndarray], start: int) -> np.ndarray:
    """The symbols of several texts, each after ``CONTEXT`` times ``start``."""
    return np.concatenate([part for text in texts for part in (np.full(CONTEXT, start), text)])


def _pieces(line: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """A line in pieces of ``size`` places, each with the symbols before it."""
    for at in range(CONTEXT, len(line), size):
        yield line[at - CONTEXT : at + size]


def _batched(texts: Iterator[np.ndarray], tokens_in: int = BATCH) -> Iterator[list[np.ndarray]]:
    """Texts in groups of about ``tokens_in`` tokens."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= tokens_in:
            yield held
            held, size = [], 0
    if held:
        yield held


def train_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on every row of ``text``; ``part`` (0 to ``ROUNDS`` - 1) says in which round."""
    spark = texts.sparkSession
    known = shared(spark, vocabulary)
    model = LogBilinear(vocabulary)
    names = [f"v{i}" for i in range(model.shape[1])]
    # Each task returns a table, so a few input partitions share one.
    tasks = max(spark.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // 4)
    for part in range(ROUNDS):
        start = shared(spark, model.table())

        def run(batches, start=start, part=part):
            words = known()
            local, random = LogBilinear(words, start()), np.random.default_rng(part)
            local.start_training()
            seen, dense = np.zeros(local.shape[0], np.int64), len(local.classes) + CONTEXT
            for group in _batched(words.texts(batches)):
                line = _line(group, words.symbols)
                for piece in _pieces(line, BATCH):
                    local.train(piece, random)
                seen += np.bincount(local.rows_met(line), minlength=len(seen))
                seen[-dense:] += len(line)
            met, trained = np.flatnonzero(seen), local.table()
            for at in range(0, len(met), 10_000):
                rows = met[at : at + 10_000]
                values = trained[rows] * seen[rows, None].astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(seen[rows]), *map(pa.array, values.T.copy())], ["at", "seen", *names])

        schema = "at long, seen long, " + ", ".join(f"{n} float" for n in names)
        rows = map_batches(texts.where(F.col("part") == part).select("text").coalesce(tasks), run, schema)
        mean = rows.groupBy("at").agg(*((F.sum(n) / F.sum("seen")).cast("float").alias(n) for n in names)).toArrow()
        if len(mean):
            table = model.table()
            table[mean["at"].to_numpy()] = np.stack([mean[n].to_numpy() for n in names], axis=1)
            model = LogBilinear(vocabulary, table)
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)``
    per row.  Rows where ``held_out`` is false are learned from.  Both scores
    are log10 probabilities of the whole text: ``base_score`` from smoothed
    word counts, ``score`` from the model."""
    texts = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("not held_out")
    counts = stored(count_words(training), "word_counts")
    vocabulary = build_vocabulary(counts)
    model = train_model(training.select("text", F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).alias("part")), vocabulary)
    known, table = shared(docs.sparkSession, vocabulary), shared(docs.sparkSession, model.table())

    def run(batches):
        words = known()
        trained = LogBilinear(words, table())
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols, lengths, rare = words.read(batch.column("text"))
            starts, own = np.cumsum(lengths) - lengths, symbols < words.words
            n_known = np.add.reduceat(own, starts, dtype=np.int64)
            logs = [
                trained.log_probabilities(piece)
                for group in _batched(iter(np.split(symbols, starts[1:])), SORTED)
                for piece in _pieces(_line(group, words.symbols), SORTED)
            ]
            score = np.add.reduceat(np.concatenate(logs) / np.log(10) - words.tail_logs[symbols], starts)
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths - n_known))), pa.int32()), rare)
            columns = {"n_tokens": lengths, "n_known": n_known, "counts_log": np.add.reduceat(words.count_logs[symbols], starts), "score": score}
            kept = ("row", "id", "held_out")
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, columns.values()), rare], [*kept, *columns, "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, counts_log double, score double, rare array<binary>"
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    scored = stored(map_batches(numbered, run, schema), "scored")
    # Rare words bring their counts by a join; a word without a count is new.
    n = F.coalesce("n", F.lit(0))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy(F.col("row").alias("of")).agg(F.sum(F.log10(n + 0.5)).alias("rare_log"), F.count("n").alias("rare_known"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    total = F.log10(F.lit(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return scored.join(rare, scored.row == rare.of, "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("counts_log") + rare_log - F.col("n_tokens") * total).alias("base_score"),
        (F.col("score") + rare_log).alias("score"),
    )


def score_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of the id, is held out."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    found = score_texts(load(spark, table_dir, "documents"), checksum % 5 == 1)
    return found.withColumnRenamed("id", "doc_id")
