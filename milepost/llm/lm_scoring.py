"""Score documents by their probability under a log-bilinear language model trained on the corpus.

Text is tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end token. The network
(:mod:`milepost.llm.log_bilinear`) predicts units. Each frequent token has a dedicated unit. All others are hashed by
suffix into shared units, and split a unit's probability in proportion to their exact counts with add-one smoothing,
reserving one extra count for unknown words. The model is therefore a proper distribution over a vocabulary of any
size, while the data sent to tasks stays bounded; the counts of rare words stay in a table and are joined.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm import batches
from milepost.llm.expressions import ascii_lower, find_all
from milepost.llm.log_bilinear import LogBilinear, ModelShape
from milepost.sources.scratch import materialize, scratch_tables

# The end token is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"
SUFFIX_CHARS = 3
# Number of most frequent tokens whose counts are sent to tasks, and the maximum length of such a token.
N_LISTED, MAX_LISTED_CHARS = 2**17, 64
REPLICAS_PER_MERGE = 64
REPLICA_DDL = "replica bigint, n_tokens bigint, state binary"


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent tokens and their counts.

    The first ``n_own`` tokens have dedicated units, which are followed by ``n_shared`` shared units.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    n_shared: int

    def read(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the distinct tokens, their codes in text order, and the text offsets."""
        words = batches.split_words(texts)
        distinct_tokens = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        return distinct_tokens, codes, words.bounds + np.arange(len(words.bounds))

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit id and count. The count is 0 for tokens outside this vocabulary."""
        ranks = batches.lookup_indices(tokens, self.tokens)
        suffixes = (
            pc.utf8_slice_codeunits(tokens, -SUFFIX_CHARS)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        buckets = np.array(
            [
                zlib.crc32(suffix) % self.n_shared
                for suffix in suffixes.dictionary.to_pylist()
            ],
            np.int32,
        )
        units = np.where(
            (0 <= ranks) & (ranks < self.n_own),
            ranks,
            self.n_own + buckets[suffixes.indices.to_numpy()],
        )
        return units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class CorpusModel:
    """The model returned by :func:`fit_corpus_model`. ``counts`` holds every ``token`` and its ``count``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: _Vocabulary
    # Sum of the add-one smoothed token counts of each unit, including the unknown word.
    unit_totals: np.ndarray
    network: LogBilinear


def fit_corpus_model(
    docs: DataFrame,
    shape: ModelShape | None = None,
    *,
    n_stages: int = 4,
    tokens_per_task: int = 2**21
) -> CorpusModel:
    """Count the tokens in ``docs`` and train for one epoch. Duplicate rows count once per occurrence.

    Documents are hash-partitioned into ``n_stages`` stages. In a stage, each task trains a replica of the network on
    about ``tokens_per_task`` tokens, and the replicas are averaged. The model does not depend on input partitioning,
    and a retried task produces the same replica. Empty input gives a roughly uniform distribution over units.
    """
    shape = shape or ModelShape()
    batches.limit_arrow_batch_size(docs)
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("draw"),
        batches.sanitized_text().alias("text"),
    )
    tokens = texts.select(
        F.explode(
            F.array_append(find_all(ascii_lower(F.col("text"))), END_TOKEN)
        ).alias("token")
    )
    counts = materialize(tokens.groupBy("token").count())
    n_distinct, n_tokens = counts.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    vocabulary, unit_totals = _assign_units(counts, shape.n_units)

    unigram_probs = unit_totals / unit_totals.sum()
    parameters = LogBilinear(shape, unigram_probs).parameters
    state = np.stack([parameters, np.zeros_like(parameters)])
    n_replicas = math.ceil(n_tokens / n_stages / tokens_per_task)
    for stage in range(n_stages if n_tokens else 0):
        stage_texts = texts.filter(F.pmod("draw", n_stages) == stage)
        state = _train_stage(
            stage_texts, n_replicas, vocabulary, shape, unigram_probs, state
        )
    return CorpusModel(
        counts,
        n_tokens,
        n_distinct,
        vocabulary,
        unit_totals,
        LogBilinear(shape, unigram_probs, state[0]),
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per text.

    ``score`` comes from the model, and ``base_score`` from a unigram baseline with add-one smoothing. A null or empty
    text is scored as just the end token.
    """
    vocabulary, network = model.lexicon, model.network
    log_unit_totals = np.log10(model.unit_totals)

    def score_batch(texts: pa.Array) -> pa.Array:
        distinct_tokens, codes, offsets = vocabulary.read(texts)
        units, counts = vocabulary.look_up(distinct_tokens)
        units = units[codes]
        is_rare = (counts == 0)[codes]
        unit_log_probs = network.log_probabilities(
            network.contexts(units, offsets), units
        ) / math.log(10)
        rare_tokens = distinct_tokens.take(codes[is_rare]).cast(pa.string())
        return batches.to_structs(
            n_tokens=np.diff(offsets),
            log_shares=batches.segmented_sum(
                unit_log_probs - log_unit_totals[units], offsets
            ),
            log_counts=batches.segmented_sum(np.log10(counts + 1)[codes], offsets),
            rare=batches.to_lists(
                rare_tokens, batches.sizes_to_offsets(is_rare)[offsets]
            ),
        )

    partial_scores = batches.map_texts(
        docs,
        score_batch,
        "n_tokens bigint, log_shares double, log_counts double, rare array<string>",
    )
    with scratch_tables(docs.sparkSession) as store:
        rows = docs.select("doc_id", partial_scores.alias("sums"))
        rows = store(
            rows.select(
                F.monotonically_increasing_id().alias("row_no"), "doc_id", "sums.*"
            )
        )
        rare_counts = rows.select("row_no", F.explode("rare").alias("token")).join(
            model.counts.hint("merge"), "token"
        )
        rare_counts = rare_counts.groupBy("row_no").agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare_counts"),
        )
        log_counts = F.col("log_counts") + F.coalesce("log_rare_counts", F.lit(0.0))
        scores = (
            rows.withColumn("n_listed", F.col("n_tokens") - F.size("rare"))
            .join(rare_counts, "row_no", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_listed") + F.coalesce("n_rare_known", F.lit(0))).alias(
                    "n_known"
                ),
                (
                    log_counts
                    - F.col("n_tokens")
                    * math.log10(model.n_tokens + model.n_distinct + 1)
                ).alias("base_score"),
                (log_counts + F.col("log_shares")).alias("score"),
            )
        )
        return materialize(scores)


def _assign_units(counts: DataFrame, n_units: int) -> tuple[_Vocabulary, np.ndarray]:
    """Return the vocabulary and each unit's smoothed total count. Up to 75% of units are dedicated to one token."""
    top_tokens = _most_frequent_tokens(
        counts.filter(F.length("token") <= MAX_LISTED_CHARS), N_LISTED
    )
    n_dedicated = min(n_units * 3 // 4, len(top_tokens))
    vocabulary = _Vocabulary(
        top_tokens["token"].combine_chunks(),
        top_tokens["count"].to_numpy(),
        n_dedicated,
        n_units - n_dedicated,
    )

    shared_unit = (
        F.crc32(F.right("token", F.lit(SUFFIX_CHARS)).cast("binary"))
        % vocabulary.n_shared
        + n_dedicated
    )
    shared_counts = counts.join(
        F.broadcast(counts.sparkSession.createDataFrame(top_tokens[:n_dedicated])),
        "token",
        "left_anti",
    )
    totals = np.concatenate(
        [vocabulary.counts[:n_dedicated] + 1, np.ones(vocabulary.n_shared)]
    )
    for unit_id, total in (
        shared_counts.groupBy(shared_unit).agg(F.sum(F.col("count") + 1)).collect()
    ):
        totals[unit_id] += total
    return vocabulary, totals


def _most_frequent_tokens(counts: DataFrame, n_tokens: int) -> pa.Table:
    """Return the ``n_tokens`` most frequent tokens and their counts.

    A coarse histogram first finds a count threshold, which limits the rows sent to a single task.
    """
    count_bin = F.floor(8 * F.log2("count"))
    min_bin = n_selected = 0
    for bin_id, bin_size in sorted(
        counts.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        if n_selected < n_tokens:
            min_bin = bin_id
            n_selected = n_selected + bin_size
    return (
        counts.filter(count_bin >= min_bin)
        .orderBy(F.desc("count"), "token")
        .limit(n_tokens)
        .toArrow()
    )


def _train_stage(
    texts: DataFrame,
    n_replicas: int,
    vocabulary: _Vocabulary,
    shape: ModelShape,
    unigram_probs: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Train replicas starting from ``state`` and return their average, weighted by token count.

    Row 0 of the state holds the parameters and row 1 the accumulated squared gradients.
    """

    def train_replica(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_state, n_tokens = state.copy(), 0
        network = LogBilinear(shape, unigram_probs, local_state[0])
        for batch in record_batches:
            seed = batch["draw"][0].as_py()
            rng = np.random.default_rng(abs(seed))
            for chunk in batches.slice_by_bytes(batch["text"]):
                distinct_tokens, codes, offsets = vocabulary.read(batch["text"][chunk])
                units = vocabulary.look_up(distinct_tokens)[0][codes]
                network.train(
                    network.contexts(units, offsets), units, local_state[1], rng
                )
                n_tokens += len(units)
        if n_tokens:
            yield pa.record_batch(
                {
                    "replica": [seed],
                    "n_tokens": [n_tokens],
                    "state": [local_state.tobytes()],
                }
            )

    def merge_replicas(replicas: pa.Table) -> pa.Table:
        merged = {
            "n_tokens": [pc.sum(replicas["n_tokens"])],
            "state": [_average_replicas(replicas).tobytes()],
        }
        return pa.table({"replica": [pc.min(replicas["replica"])], **merged})

    replicas = (
        texts.repartition(n_replicas, "draw")
        .sortWithinPartitions("draw")
        .mapInArrow(train_replica, REPLICA_DDL)
    )
    while n_replicas > REPLICAS_PER_MERGE:
        n_replicas = math.ceil(n_replicas / REPLICAS_PER_MERGE)
        replicas = replicas.groupBy(
            F.pmod(F.xxhash64("replica"), n_replicas)
        ).applyInArrow(merge_replicas, REPLICA_DDL)
    replicas = replicas.toArrow()
    return _average_replicas(replicas).reshape(state.shape) if len(replicas) else state


def _average_replicas(replicas: pa.Table) -> np.ndarray:
    replicas = replicas.sort_by("replica")
    weights = replicas["n_tokens"].to_numpy()
    states = (
        np.frombuffer(state.as_buffer(), np.float32) for state in replicas["state"]
    )
    return sum(
        state * weight
        for state, weight in zip(states, weights / weights.sum(), strict=True)
    ).astype(np.float32)
