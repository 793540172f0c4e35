"""Score documents with a hierarchical Pitman-Yor word bigram language model.

The model follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes"
(2006), and uses its Chinese restaurant process terminology. Each context word has a restaurant
whose customers are the tokens that follow it, and a dish is a word type in a restaurant. Each table
adds one customer to the root restaurant, which is shared by all contexts and has a uniform base
distribution over the vocabulary plus one unknown word.

Table counts are sampled with blocked Gibbs sweeps. Each sweep first samples a new-table rate for
each restaurant and a root probability for each word. Given these, all dishes are conditionally
independent and can be resampled in parallel, even when a restaurant spans several tasks.

The model is never collected to one machine. Words and bigrams are hash-partitioned into buckets,
and each document shard looks up each distinct key only once, so frequent words do not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from listenlab.llm.arrays import (
    factorize,
    lookup_indices,
    lookup_sorted_indices,
    mix64,
    find_run_starts,
    sums,
)
from listenlab.llm.corpus import assign_shards
from listenlab.llm.packets import (
    PACKET_SCHEMA,
    pack,
    apply_per_group,
    record_sources,
    unpack,
    unpack_responses,
)
from listenlab.llm.seating import sample_table_counts
from listenlab.llm.words import Words
from listenlab.session import short_lived_shuffles
from listenlab.sources.filesystem import materialize, replace_checkpoint
from listenlab.validation import require_at_least

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_END_TOKEN = 0
# Packet source values that separate a bucket's singleton bigrams from its repeated bigrams.
_SINGLE, _SHARED = 0, 1
_BASE_SMOOTHING = 0.1
_PRIME_ID_LIMIT = 3_037_000_493


@dataclass(frozen=True)
class SamplingConfig:
    """Pitman-Yor hyperparameters and the number of burn-in and retained Gibbs sweeps."""

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 42

    def __post_init__(self):
        require_at_least("burn_in", self.burn_in, 0)
        require_at_least("samples", self.samples, 1)
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("the discounts must lie between 0 and 1")
        if min(self.strength, self.root_strength) <= 0:
            raise ValueError("the strengths must be positive")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored as word and bigram counts with sampled table counts.

    ``tokens`` is the number of training tokens and ``types`` is the vocabulary size.
    ``root_totals`` holds the root restaurant's customer and table counts for each sample.
    """

    sampling: SamplingConfig
    buckets: int
    words: DataFrame
    bigrams: DataFrame
    tokens: int
    types: int
    root_totals: list[tuple[int, int]]

    def score(self, docs: DataFrame, shard_bytes: int | None = None) -> DataFrame:
        """Return the log10 probability (``score``) and ``perplexity`` of each document.

        Token probabilities are averaged over the Gibbs samples. ``n_tokens`` is the document's
        token count and ``n_known`` counts the tokens seen in training. ``base_score`` is a
        baseline from a unigram model with add-0.1 smoothing.

        Null or empty text is scored as just the end token. Rows with a null ``doc_id`` are dropped,
        and every other row, including duplicates, produces one output row. Extra columns are
        ignored, and empty input produces empty output.
        """
        shards, shard_count = assign_shards(docs, shard_bytes)
        steps = _TaskSteps(self.sampling, self.buckets)
        lookup = partial(self._ask, copies=shard_count // self.buckets)
        word_requests = apply_per_group(steps.count_words, shards)
        bigram_requests = apply_per_group(
            steps.count_bigrams,
            shards,
            lookup(steps.tell_ids, self.words, word_requests),
        )
        word_responses = lookup(steps.tell_words, self.words, word_requests)
        bigram_responses = lookup(steps.tell_bigrams, self.bigrams, bigram_requests)
        responses = word_responses.withColumn("is_word", lit(True))
        responses = responses.unionByName(
            bigram_responses.withColumn("is_word", lit(False))
        )
        predict = partial(steps.predict, self.tokens, self.types, self.root_totals)
        scores = apply_per_group(predict, shards, responses, schema=_SCORE_SCHEMA)
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _ask(
        self, lookup_fn: Callable, model_df: DataFrame, requests: DataFrame, copies: int
    ) -> DataFrame:
        """Run lookup requests against the model's buckets.

        When the input is much larger than the training corpus, each bucket is replicated
        ``copies`` times and the requests are salted to spread the load.
        """
        if copies <= 1:
            return apply_per_group(lookup_fn, model_df, requests)
        buckets, target = self.buckets, col("target")
        replica_ids = sequence(target, target + (copies - 1) * buckets, lit(buckets))
        return apply_per_group(
            lambda replica_id, stored, replica_requests: lookup_fn(
                replica_id % buckets, stored, replica_requests
            ),
            model_df.withColumn("target", explode(replica_ids)),
            requests.withColumn("target", target + col("source") % copies * buckets),
        )


def train_language_model(
    docs: DataFrame,
    sampling: SamplingConfig | None = None,
    shard_bytes: int | None = None,
) -> LanguageModel:
    """Train a language model on the ``text`` of all rows with a non-null ``doc_id``.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The end
    token also serves as the context of the first word. Words are identified by a 64-bit hash.
    Duplicate rows are counted each time. If the input is empty, every token maps to the unknown
    word, which then has probability 1.
    """
    sampling = sampling or SamplingConfig()
    shards, buckets = assign_shards(docs, shard_bytes)
    steps = _TaskSteps(sampling, buckets)
    with short_lived_shuffles(docs.sparkSession):
        word_counts = materialize(apply_per_group(steps.count_words, shards))
        words = materialize(apply_per_group(steps.merge_words, word_counts))
        bigram_counts = apply_per_group(
            steps.count_bigrams,
            shards,
            apply_per_group(steps.tell_ids, words, word_counts),
        )
        bigrams = replace_checkpoint(
            word_counts, apply_per_group(steps.merge_bigrams, bigram_counts)
        )
        initial_table_counts = bigrams.mapInArrow(
            partial(steps.tally_tables, None), PACKET_SCHEMA
        )
        words = replace_checkpoint(
            words, apply_per_group(steps.open_first_tables, words, initial_table_counts)
        )
        totals = [steps.totals(words, 0)]

        # A singleton bigram always has exactly one table, so only repeated bigrams are resampled.
        repeated_bigrams = materialize(bigrams.filter(col("source") == _SHARED))
        for sweep in range(1, sampling.burn_in + sampling.samples + 1):
            requests = repeated_bigrams.mapInArrow(steps.ask_weights, PACKET_SCHEMA)
            weights = apply_per_group(
                partial(steps.draw_weights, sweep, totals[-1]), words, requests
            )
            repeated_bigrams = replace_checkpoint(
                repeated_bigrams,
                apply_per_group(
                    partial(steps.reseat, sweep), repeated_bigrams, weights
                ),
            )
            table_counts = repeated_bigrams.mapInArrow(
                partial(steps.tally_tables, sweep), PACKET_SCHEMA
            )
            resample_root = partial(steps.reseat_root, sweep, totals[-1])
            words = replace_checkpoint(
                words, apply_per_group(resample_root, words, table_counts)
            )
            totals.append(steps.totals(words, sweep))

    bigrams = bigrams.filter(col("source") == _SINGLE).unionByName(repeated_bigrams)
    root_totals = [
        (sample.customers, sample.tables) for sample in totals[-sampling.samples :]
    ]
    return LanguageModel(
        sampling,
        buckets,
        words,
        bigrams,
        totals[0].tokens,
        totals[0].types,
        root_totals,
    )


@dataclass(frozen=True)
class _CorpusTotals:
    """Corpus token and type counts, and the root's customer and table counts after a sweep."""

    tokens: int
    types: int
    customers: int
    tables: int


class _ShardTokens:
    """The token ``hashes`` of a shard, along with the distinct hashes and their counts."""

    def __init__(self, docs: pa.Table):
        words = Words([text.lower() for text in docs["text"].to_pylist()])
        self.hashes = np.insert(
            words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN
        )
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.distinct, self.counts = np.unique(self.hashes, return_counts=True)

    def bigrams(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bigrams sorted by word ``ids``, and each token's bigram index.

        Each bigram is a pair of indices into ``distinct``.
        """
        id_order = np.argsort(ids, kind="stable")
        ranks = lookup_indices(self.hashes, self.distinct[id_order])
        codes, bigram_indices = factorize(np.roll(ranks, 1) * len(ids) + ranks)
        contexts = codes // len(ids)
        return (
            id_order[np.stack([contexts, codes - contexts * len(ids)])],
            bigram_indices,
        )


class _VocabBucket:
    """One bucket of the vocabulary, sorted by descending count.

    A word id encodes its index and bucket, so frequent words get small ids that pack compactly.

    ``first_tables`` holds each word's number of distinct successors and distinct predecessors,
    which are its table counts as a context and as a dish with one table per bigram. For each
    sample, ``further_tables`` holds the extra tables in those two roles and in the root restaurant.
    """

    def __init__(self, packets: pa.Table, samples: int):
        self.columns = unpack(packets, 4 + 3 * samples)
        self.hashes, self.counts = self.columns[:2]
        self.first_tables = self.columns[2:4]
        self.further_tables = self.columns[4:].reshape(samples, 3, len(self.hashes))

    def seating(self, sample: int) -> np.ndarray:
        """Return each word's table count as a context, root customer count and root table count."""
        return _combine_table_counts(self.first_tables, self.further_tables[sample])


def _combine_table_counts(
    first_tables: np.ndarray, extra_tables: np.ndarray
) -> np.ndarray:
    return np.vstack([first_tables, first_tables[1] > 0]) + extra_tables


def _bigram_keys(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Encode id pairs as order-preserving keys.

    Beyond three billion words, the keys overflow and act as hashes within a bucket.
    """
    return context_ids * _PRIME_ID_LIMIT + word_ids


def _factorize_bigram_words(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word ids, and each bigram's context and word as indices into them."""
    ids, indices = factorize(bigrams[:2].ravel())
    return ids, indices.reshape(2, -1)


def _take_or_zeros(columns: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.pad(columns, [(0, 0), (0, 1)]).take(indices, axis=1)


def _iter_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        for row, bucket in enumerate(batch["target"].to_pylist()):
            yield bucket, pa.table(batch.slice(row, 1))


@dataclass(frozen=True)
class _TaskSteps:
    """Per-task steps for training and scoring.

    A bigram bucket has columns for the context id, word id and customer count, followed by one
    column per sample with the number of extra tables beyond the first.
    """

    sampling: SamplingConfig
    buckets: int

    def _words(self, packets: pa.Table) -> _VocabBucket:
        return _VocabBucket(packets, self.sampling.samples)

    def _bigrams(self, packets: pa.Table) -> np.ndarray:
        return unpack(packets, 3 + self.sampling.samples)

    def _sample(self, sweep: int) -> int:
        """Return the sample index for a sweep. The first sample overwrites the burn-in state."""
        return max(0, sweep - self.sampling.burn_in - 1)

    def _random(self, *stream_key: int) -> np.random.Generator:
        """Return a seeded generator so that task retries are deterministic."""
        return np.random.default_rng([self.sampling.seed, *stream_key])

    def count_words(self, shard: int, docs: pa.Table) -> pa.Table:
        tokens = _ShardTokens(docs)
        return pack(
            shard, tokens.distinct % self.buckets, tokens.distinct, tokens.counts
        )

    def merge_words(self, bucket: int, partial_counts: pa.Table) -> pa.Table:
        hashes, counts = unpack(partial_counts, 2)
        hashes, indices = np.unique(hashes, return_inverse=True)
        counts = sums(indices, counts, len(hashes))
        order = np.argsort(-counts, kind="stable")
        zero_table_counts = np.zeros(
            (2 + 3 * self.sampling.samples, len(hashes)), np.int64
        )
        return pack(bucket, bucket, hashes[order], counts[order], *zero_table_counts)

    def _ids(self, bucket: int, indices: np.ndarray) -> np.ndarray:
        """Encode indices in a bucket as word ids. Unknown words (index -1) get the lowest ids."""
        return (indices + 1) * self.buckets + bucket

    def _addresses(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode word ids into buckets and indices within those buckets."""
        return ids % self.buckets, ids // self.buckets - 1

    def tell_ids(self, bucket: int, words: pa.Table, requests: pa.Table) -> pa.Table:
        indices = lookup_indices(unpack(requests, 2)[0], self._words(words).hashes)
        return pack(bucket, record_sources(requests), self._ids(bucket, indices))

    def count_bigrams(
        self, shard: int, docs: pa.Table, responses: pa.Table
    ) -> pa.Table:
        tokens = _ShardTokens(docs)
        (ids,) = unpack_responses(responses, 1, tokens.distinct % self.buckets)
        pairs, bigram_indices = tokens.bigrams(ids)
        pairs = ids[pairs]
        return pack(shard, self._bucket_of(*pairs), *pairs, np.bincount(bigram_indices))

    def _bucket_of(self, context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return (
            mix64(mix64(context_ids).view(np.int64) + word_ids) >> 32
        ) * self.buckets >> 32

    def merge_bigrams(self, bucket: int, partial_counts: pa.Table) -> pa.Table:
        context_ids, word_ids, counts = unpack(partial_counts, 3)
        order = np.argsort(_bigram_keys(context_ids, word_ids))
        context_ids, word_ids = context_ids[order], word_ids[order]
        run_starts = find_run_starts(context_ids, word_ids)
        customers = np.add.reduceat(counts[order], run_starts)

        def build_packet(source: int, mask: np.ndarray) -> pa.Table:
            rows = run_starts[mask]
            zero_table_counts = np.zeros((self.sampling.samples, len(rows)), np.int8)
            return pack(
                source,
                bucket,
                context_ids[rows],
                word_ids[rows],
                customers[mask],
                *zero_table_counts,
            )

        return pa.concat_tables(
            [
                build_packet(_SINGLE, customers == 1),
                build_packet(_SHARED, customers > 1),
            ]
        )

    def tally_tables(
        self, sweep: int | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum the table counts for each word, as a context and as a dish.

        Counts the sweep's extra tables, or one table per bigram if ``sweep`` is None.
        """
        for bucket, packet in _iter_packets(batches):
            bigrams = self._bigrams(packet)
            tables = (
                np.ones_like(bigrams[2])
                if sweep is None
                else bigrams[3 + self._sample(sweep)]
            )
            ids, indices = _factorize_bigram_words(
                bigrams[:2].compress(tables > 0, axis=1)
            )
            totals = (
                sums(role_indices, tables[tables > 0], len(ids))
                for role_indices in indices
            )
            yield from pack(bucket, *self._addresses(ids), *totals).to_batches()

    @staticmethod
    def _add_up(table_counts: pa.Table, size: int) -> list[np.ndarray]:
        indices, *counts_by_role = unpack(table_counts, 3)
        return [sums(indices, counts, size) for counts in counts_by_role]

    def open_first_tables(
        self, bucket: int, stored: pa.Table, table_counts: pa.Table
    ) -> pa.Table:
        """Initialize with one table per dish, which corresponds to Kneser-Ney smoothing."""
        words = self._words(stored)
        words.first_tables[:] = self._add_up(table_counts, len(words.hashes))
        return pack(bucket, bucket, *words.columns)

    def ask_weights(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, packet in _iter_packets(batches):
            ids, _ = _factorize_bigram_words(self._bigrams(packet))
            yield from pack(bucket, *self._addresses(ids)).to_batches()

    def draw_weights(
        self,
        sweep: int,
        totals: _CorpusTotals,
        bucket: int,
        stored: pa.Table,
        requests: pa.Table,
    ) -> pa.Table:
        """Sample each word's new-table rate as a context and its root probability."""
        config = self.sampling
        rng = self._random(sweep, 1, bucket)
        tables, customers, root_tables = self._words(stored).seating(
            self._sample(sweep - 1)
        )
        table_rates = config.discount * rng.gamma(
            config.strength / config.discount + tables
        )
        base_mass = (config.root_strength + config.root_discount * totals.tables) / (
            totals.types + 1
        )
        mass = rng.gamma(customers - config.root_discount * root_tables + base_mass)
        root_probs = mass / (config.root_strength + totals.customers)
        weight_bits = (
            np.stack([table_rates, root_probs]).astype(np.float32).view(np.int32)
        )
        return pack(
            bucket, record_sources(requests), *weight_bits[:, unpack(requests, 1)[0]]
        )

    def reseat(
        self, sweep: int, bucket: int, stored: pa.Table, weights: pa.Table
    ) -> pa.Table:
        bigrams = self._bigrams(stored)
        ids, (context_indices, word_indices) = _factorize_bigram_words(bigrams)
        weight_bits = unpack_responses(weights, 2, ids % self.buckets)
        table_rates, root_probs = (
            weight_bits.astype(np.int32).view(np.float32).astype(float)
        )
        new_table_weights = table_rates[context_indices] * root_probs[word_indices]
        rng = self._random(sweep, 2, bucket)
        tables = sample_table_counts(
            bigrams[2], new_table_weights, self.sampling.discount, rng
        )
        bigrams[3 + self._sample(sweep)] = tables - 1
        return pack(_SHARED, bucket, *bigrams)

    def reseat_root(
        self,
        sweep: int,
        totals: _CorpusTotals,
        bucket: int,
        stored: pa.Table,
        table_counts: pa.Table,
    ) -> pa.Table:
        config, words = self.sampling, self._words(stored)
        extra_tables = words.further_tables[self._sample(sweep)]
        extra_tables[:2] = self._add_up(table_counts, len(words.hashes))
        shape = config.root_strength / config.root_discount + totals.tables
        table_rate = config.root_discount * self._random(sweep, 3).gamma(shape)
        customers = words.first_tables[1] + extra_tables[1]
        new_table_weights = np.full(len(customers), table_rate / (totals.types + 1))
        rng = self._random(sweep, 4, bucket)
        extra_tables[2] = (
            sample_table_counts(customers, new_table_weights, config.root_discount, rng)
            - 1
        )
        return pack(bucket, bucket, *words.columns)

    def totals(self, words: DataFrame, sweep: int) -> _CorpusTotals:
        names = [field.name for field in fields(_CorpusTotals)]

        def sum_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, packet in _iter_packets(batches):
                vocab = self._words(packet)
                columns = [
                    vocab.counts,
                    vocab.counts > 0,
                    *vocab.seating(self._sample(sweep))[1:],
                ]
                yield pa.record_batch([[column.sum()] for column in columns], names)

        bucket_totals = words.mapInArrow(
            sum_buckets, ", ".join(f"{name} long" for name in names)
        )
        return _CorpusTotals(
            *(total or 0 for total in bucket_totals.groupBy().sum().first())
        )

    def tell_words(self, bucket: int, stored: pa.Table, requests: pa.Table) -> pa.Table:
        words = self._words(stored)
        indices = lookup_indices(unpack(requests, 2)[0], words.hashes)
        word_stats = _take_or_zeros(words.columns[1:], indices)
        return pack(
            bucket, record_sources(requests), self._ids(bucket, indices), *word_stats
        )

    def tell_bigrams(
        self, bucket: int, stored: pa.Table, requests: pa.Table
    ) -> pa.Table:
        bigrams = self._bigrams(stored)
        keys = _bigram_keys(*bigrams[:2])
        requested_keys = _bigram_keys(*unpack(requests, 3)[:2])
        indices = lookup_sorted_indices(requested_keys, keys)
        bigram_stats = np.stack([bigrams[2], bigrams[3:].sum(axis=0)])
        return pack(
            bucket, record_sources(requests), *_take_or_zeros(bigram_stats, indices)
        )

    def predict(
        self,
        token_count: int,
        vocab_size: int,
        root_totals: list[tuple[int, int]],
        _: int,
        docs: pa.Table,
        responses: pa.Table,
    ) -> pa.Table:
        config, tokens = self.sampling, _ShardTokens(docs)
        word_stats = responses.filter(responses["is_word"])
        word_stats = unpack_responses(
            word_stats, 4 + 3 * config.samples, tokens.distinct % self.buckets
        )
        ids, counts = word_stats[:2]
        (context_indices, word_indices), token_to_bigram = tokens.bigrams(ids)
        bigram_buckets = self._bucket_of(ids[context_indices], ids[word_indices])
        customers, extra_tables = unpack_responses(
            responses.filter(pc.invert(responses["is_word"])), 2, bigram_buckets
        )

        mass = customers - config.discount * (
            (customers > 0) + extra_tables / config.samples
        )
        samples = word_stats[4:].reshape(config.samples, 3, -1)
        for sample, (total_customers, total_tables) in zip(
            samples, root_totals, strict=True
        ):
            tables, root_customers, root_tables = _combine_table_counts(
                word_stats[2:4], sample
            )
            base_mass = (config.root_strength + config.root_discount * total_tables) / (
                vocab_size + 1
            )
            root_mass = root_customers - config.root_discount * root_tables + base_mass
            root_probs = root_mass / (config.root_strength + total_customers)
            backoff_mass = config.strength + config.discount * tables
            mass += (
                backoff_mass[context_indices]
                * root_probs[word_indices]
                / config.samples
            )
        scores = np.log10(mass / (config.strength + counts[context_indices]))
        base_scores = np.log10(
            (counts + _BASE_SMOOTHING)
            / (token_count + _BASE_SMOOTHING * (vocab_size + 1))
        )

        token_to_word = word_indices[token_to_bigram]

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, tokens.bounds[:-1])

        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": sum_per_doc(np.sign(counts)[token_to_word]),
                "base_score": sum_per_doc(base_scores[token_to_word]),
                "score": sum_per_doc(scores[token_to_bigram]),
            }
        )
