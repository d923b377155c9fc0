"""Language model training and document scoring.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
A null or empty text therefore has one token.

Exact counts of all training tokens are stored in a table of any size. The most frequent tokens get
their own embeddings in a log-bilinear model. The rest share a single embedding, whose probability
is split by smoothed count among them and one unseen token, so that each prediction sums to one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from terrace.llm.documents import doc_id, text_or_empty
from terrace.llm.log_bilinear import LogBilinear, ModelConfig
from terrace.llm.ragged import RaggedArray
from terrace.llm.tasks import apply_text_udf, configure_executors, iter_text_slices
from terrace.operators.skew import skew_join
from terrace.sources.filesystem import ScratchDirectory

_SMOOTHING = 0.5
_BATCH_BYTES = 3 << 20
_MAX_FREQUENT_TOKEN_BYTES = 64
_MAX_BUFFERED_COUNTS = 1 << 20
_BLOCK_WEIGHTS = 2048

# Weight updates are quantized and summed as integers so the result is independent of task order.
_WEIGHT_UNIT = 2.0**-12


@dataclass(frozen=True)
class TrainingConfig:
    """Language model training parameters.

    Attributes:
        vector_tokens: Maximum number of tokens with their own embedding.
        listed_tokens: Maximum number of tokens whose counts are sent to every task. Other counts
            are looked up with a join. Raising it above ``vector_tokens`` does not affect results.
        mixings: Number of parameter averaging rounds per epoch, each on one split of the corpus.
            Every task trains a model replica on its own texts, then the replicas are averaged.
        epochs: Number of passes over the corpus.
    """

    shape: ModelConfig = ModelConfig()
    vector_tokens: int = 8191
    listed_tokens: int = 131_072
    mixings: int = 3
    epochs: int = 1


@dataclass(frozen=True)
class Vocabulary:
    """The exact ``count`` of each training ``token``, and a bounded list of the most frequent.

    Attributes:
        listed: The most frequent tokens and their counts, in descending order of count.
    """

    counts: DataFrame
    total: int
    distinct: int
    listed: pa.Table

    @property
    def mass(self) -> float:
        """The total smoothed count of all tokens, including one unseen token."""
        return self.total + _SMOOTHING * (self.distinct + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A log-bilinear model over the most frequent tokens, plus one shared token for the rest."""

    vocabulary: Vocabulary
    network: LogBilinear
    weights: np.ndarray
    shared_mass: float


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text. An empty token ends each text."""
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.if_else(
        pc.equal(normalized, ""),
        normalized,
        pc.binary_join_element_wise(normalized, "", " "),
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    return token_lists.flatten(), pc.list_value_length(token_lists).to_numpy()


def _tokens_to_ids(tokens: pa.Array, vocab_tokens: pa.Array) -> np.ndarray:
    """Map each token to its index in ``vocab_tokens``, or to ``len(vocab_tokens)`` if absent."""
    return (
        pc.index_in(tokens, value_set=vocab_tokens)
        .fill_null(len(vocab_tokens))
        .to_numpy()
        .astype(np.int64)
    )


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"token": sums["values"], "count": sums["counts_sum"]}
        ).to_batches()

    buffered_counts = []
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _BATCH_BYTES):
            buffered_counts.append(pc.value_counts(_tokenize(texts)[0]))
            if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffered_counts)
                buffered_counts = []
    if buffered_counts:
        yield from merge_counts(buffered_counts)


def _build_vocabulary(texts: DataFrame, top_k: int) -> Vocabulary:
    partial_counts = texts.mapInArrow(
        _count_partition_tokens, "token string, count bigint"
    )
    counts = ScratchDirectory(texts.sparkSession).store(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    is_short = octet_length("token") <= _MAX_FREQUENT_TOKEN_BYTES
    log2_histogram = counts.groupBy(length(F.bin("count"))).agg(
        F.min("count").alias("lowest"),
        F.sum("count").alias("total"),
        count("*").alias("distinct"),
        count_if(is_short).alias("short"),
    )
    # Without a minimum count, every partition would contribute top_k candidate tokens.
    min_count, total, distinct, num_short = 0, 0, 0, 0
    for bucket in sorted(log2_histogram.collect(), reverse=True):
        min_count = bucket.lowest if num_short < top_k else min_count
        total = total + bucket.total
        distinct = distinct + bucket.distinct
        num_short += bucket.short
    frequent = counts.where(is_short & (col("count") >= min_count)).orderBy(
        desc("count"), "token"
    )
    return Vocabulary(
        counts, total, distinct, frequent.limit(top_k).toArrow().combine_chunks()
    )


def _train_and_average_weights(
    texts: DataFrame,
    vocab_tokens: pa.Array,
    network: LogBilinear,
    initial_weights: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Train a model replica in each task and average the replicas, weighted by token count."""
    num_blocks = -(-len(initial_weights) // _BLOCK_WEIGHTS)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng((seed, TaskContext.get().partitionId()))
        # A plain copy would keep the unpickled dtype, which makes NumPy scatter ops much slower.
        weights = initial_weights.astype(np.float32)
        num_tokens = 0
        squared_grads = np.zeros(
            len(initial_weights) // network.shape.dimensions, np.float32
        )
        for batch in batches:
            for tokens, lengths in map(
                _tokenize, iter_text_slices(batch["text"], _BATCH_BYTES)
            ):
                sequences = RaggedArray.of_lengths(
                    _tokens_to_ids(tokens, vocab_tokens), lengths
                )
                network.learn(weights, squared_grads, sequences, rng)
                num_tokens += len(tokens)
        if num_tokens:
            deltas = np.zeros((num_blocks, _BLOCK_WEIGHTS), np.int16)
            deltas.flat[: len(initial_weights)] = np.rint(
                (weights - initial_weights) / _WEIGHT_UNIT
            ).clip(-32767, 32767)
            columns = (
                np.arange(num_blocks),
                [num_tokens] * num_blocks,
                RaggedArray.of_rows(deltas).as_binaries(),
            )
            yield pa.record_batch(list(columns), ["block", "tokens", "moves"])

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_blocks, _BLOCK_WEIGHTS), np.int64)
        token_counts = np.zeros(num_blocks, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                deltas = np.frombuffer(row["moves"], np.int16).astype(np.int64)
                sums[row["block"]] += row["tokens"] * deltas
                token_counts[row["block"]] += row["tokens"]
        block_ids = np.flatnonzero(token_counts)
        means = RaggedArray.of_rows(
            sums[block_ids] / token_counts[block_ids, None] * _WEIGHT_UNIT
        )
        yield pa.record_batch([block_ids, means.as_binaries()], ["block", "move"])

    task_deltas = texts.mapInArrow(
        train_partition, "block bigint, tokens bigint, moves binary"
    )
    means = (
        task_deltas.repartition("block")
        .mapInArrow(average_deltas, "block bigint, move binary")
        .collect()
    )
    mean_delta = np.frombuffer(b"".join(row.move for row in sorted(means)))[
        : len(initial_weights)
    ]
    return initial_weights + mean_delta.astype(np.float32) if means else initial_weights


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on every token of every document. Only counts and weights are shuffled.

    A model trained on no documents has an empty vocabulary and assigns every text probability one.
    """
    configure_executors(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = _build_vocabulary(
        texts, max(config.listed_tokens, config.vector_tokens)
    )
    embedding_vocab = vocabulary.listed[: config.vector_tokens]
    smoothed_counts = embedding_vocab["count"].to_numpy() + _SMOOTHING
    shared_mass = vocabulary.mass - float(smoothed_counts.sum())
    network = LogBilinear(np.append(smoothed_counts, shared_mass), config.shape)
    vocab_tokens = pa.array(embedding_vocab["token"].to_pylist(), pa.string())
    weights = network.initial_weights()
    for step in range(config.epochs * config.mixings):
        is_in_split = (
            pmod(xxhash64("doc_id"), lit(config.mixings)) == step % config.mixings
        )
        split_texts = docs.where(is_in_split).select(text_or_empty().alias("text"))
        weights = _train_and_average_weights(
            split_texts, vocab_tokens, network, weights, step
        )
    return LanguageModel(vocabulary, network, weights, shared_mass)


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the score terms that need no join, and collect each document's ``unlisted`` tokens.

    ``listed_logs`` sums the log10 smoothed counts of the document's tokens that are in the frequent
    token list. ``shared_logs`` is the same sum restricted to tokens without their own embedding.
    """
    frequent = model.vocabulary.listed
    network = model.network
    weights = model.weights
    vocab_tokens = frequent["token"].combine_chunks()
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + _SMOOTHING), 0)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens, lengths = _tokenize(texts)
        token_ids = _tokens_to_ids(tokens, vocab_tokens)
        is_shared = token_ids >= network.tokens - 1
        is_unlisted = token_ids == len(vocab_tokens)
        sequences = RaggedArray.of_lengths(
            np.minimum(token_ids, network.tokens - 1), lengths
        )
        unlisted_tokens = RaggedArray.of_lengths(
            tokens.filter(is_unlisted), sequences.sums(is_unlisted)
        )
        columns = {
            "n_tokens": lengths.astype(np.int64),
            "n_shared": sequences.sums(is_shared),
            "network_score": sequences.sums(
                network.log_probabilities(weights, sequences)
            )
            / math.log(10),
            "listed_logs": sequences.sums(log_counts[token_ids]),
            "shared_logs": sequences.sums(log_counts[token_ids] * is_shared),
            "unlisted": unlisted_tokens.as_lists(),
        }
        return pa.record_batch(columns).to_struct_array()

    output_schema = (
        "n_tokens bigint, n_shared double, network_score double, listed_logs double, "
        "shared_logs double, unlisted array<string>"
    )
    sums = apply_text_udf(
        docs.sparkSession, score_batch, output_schema, _BATCH_BYTES
    ).alias("sums")
    row_no = monotonically_increasing_id().alias("row_no")
    return docs.select(doc_id(), sums).select("doc_id", "sums.*", row_no)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text as ``score``.

    Also returns ``perplexity``, ``n_tokens``, the number of tokens seen in training (``n_known``),
    and the log10 probability under the smoothed unigram model (``base_score``).
    """
    partial_scores = ScratchDirectory(docs.sparkSession).store(
        _compute_partial_scores(docs, model)
    )
    unlisted_tokens = partial_scores.select(
        "row_no", explode("unlisted").alias("token")
    )
    unlisted_stats = (
        skew_join(unlisted_tokens, model.vocabulary.counts, ["token"])
        .groupBy("row_no")
        .agg(
            count_if(isnull("count")).alias("n_unseen"),
            F.sum(log10(zeroifnull("count") + _SMOOTHING)).alias("unlisted_logs"),
        )
    )
    n_tokens = col("n_tokens")
    unlisted_logs = zeroifnull("unlisted_logs")
    base_score = (
        col("listed_logs")
        + unlisted_logs
        - n_tokens * math.log10(model.vocabulary.mass)
    )
    shared_logs = col("shared_logs") + unlisted_logs
    score = (
        col("network_score")
        + shared_logs
        - col("n_shared") * math.log10(model.shared_mass)
    )
    return partial_scores.join(unlisted_stats, "row_no", "left").select(
        "doc_id",
        n_tokens,
        (n_tokens - zeroifnull("n_unseen")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
