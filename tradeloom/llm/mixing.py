"""Mix sources to target weights in fixed-length word blocks, using only DataFrame functions.

1. Each source's documents are shuffled and concatenated, repeating as needed to reach its target,
   and the resulting stream is split into numbered blocks.
2. Each output shard samples how many blocks it takes from each source.
3. A source's draws, in shard order, are mapped to block numbers by a pseudorandom permutation.
4. Blocks are joined to their assigned slots on block number.

Planning uses only document sizes. Text is shuffled only when a plan is materialised as documents or
blocks. All randomness comes from hashing the seed and the data, so reruns and task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.aggregates import coalesce_zero, total
from tradeloom.llm.corpus import (
    WORD_PATTERN,
    to_keyed_rows,
    let,
    read_corpus,
    row_key,
    with_text,
    extract_words,
)
from tradeloom.operators.joins import lookup_join
from tradeloom.operators.ordered import with_row_number, with_running_total
from tradeloom.workspace import Scratch, checkpoint

WEIGHTS = (5, 2, 1)

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a weighted source mix.

    A budget of ``volume`` times the total word count is split across sources by weight, with each
    source capped at ``max_repeats`` times its own word count.

    ``weights`` is either a mapping from source to weight, with unlisted sources weighted 0, or a
    sequence assigned round-robin to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = WEIGHTS
    volume: float = 1.5
    max_repeats: int = 2
    block_words: int = 1024
    blocks_per_shard: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Assignment of document spans to output blocks.

    ``entries`` has one row per input row: a unique ``entry`` id, its ``doc_id`` and ``size``, and its
    source's ``source_size`` and ``target``. ``pieces`` has one row per document span in a block: the
    block's ``shard`` and ``slot``, the ``offset`` within the block, the ``entry`` and row ``key``, the
    document's ``repeat`` index, and the span's ``first_word`` in the document and length ``n_words``.
    """

    entries: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan a mix of (``doc_id``, ``source``, ``text``) rows in which each source meets its target word count exactly.

    A capped source's shortfall is redistributed to the others by weight. Only the last block of each
    source can be partial or truncate a document. Long documents span multiple blocks, and null or
    blank ones are never sampled. A null source is treated like any other. Duplicate rows count as
    separate documents, and ids may be null or duplicated. Other columns, regardless of name, only
    affect the shuffle order. Empty input gives an empty plan.
    """
    source = F.struct(
        F.col("source").isNull().alias("is_null"), F.col("source").alias("name")
    )
    size = F.array_size(extract_words()).cast("bigint")
    with Scratch(docs.sparkSession) as scratch:
        doc_stats = docs.select(
            "doc_id",
            row_key(docs).alias("key"),
            source.alias("source"),
            size.alias("size"),
        )
        sizes = scratch.keep(
            doc_stats.withColumn("entry", F.monotonically_increasing_id())
        )
        totals = scratch.keep(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = _with_targets(
            scratch.keep(_with_weights(totals, config.weights)), config
        )
        shuffled = lookup_join(sizes, sources, ["source"]).withColumn(
            "lot", F.xxhash64(F.lit(config.seed), "key")
        )
        entries = checkpoint(
            _with_start_offset(scratch.keep(shuffled), ["lot", "entry"], "size")
        )
        pieces = _pack_blocks(entries, config.block_words)
        slots = checkpoint(
            _assign_slots(
                scratch.keep(_sample_block_counts(pieces, sources, config)),
                sources,
                config,
            )
        )
    assigned_pieces = slots.join(pieces, ["source_no", "block"]).drop(
        "source_no", "block"
    )
    return MixPlan(
        entries.select("entry", "doc_id", "size", "source_size", "target"),
        assigned_pieces,
    )


def _with_weights(
    totals: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    numbered = with_row_number(totals, [], ["source"], "source_no")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return numbered.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_index = ((F.col("source_no") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and ``quota`` by raising the words per unit weight until uncapped sources fill the remaining budget."""
    max_words = F.col("source_size") * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_words = config.volume * total("source_size") - total(
            max_words, is_capped
        )
        (next_estimate,) = sources.agg(
            coalesce_zero(F.try_divide(remaining_words, total("weight", ~is_capped)))
        ).first()
        if next_estimate <= words_per_weight * (1 + 1e-12):
            break
        words_per_weight = next_estimate
    targets = sources.withColumn(
        "target", F.least(F.col("weight") * words_per_weight, max_words.cast("double"))
    )
    return targets.withColumn("quota", F.round("target").cast("bigint"))


def _with_start_offset(
    df: DataFrame, order_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``start``, the exclusive running total of ``size_col`` per source. Large sources are summed in chunks."""
    running_totals = with_running_total(
        df, ["source_no"], order_cols, size_col, "start"
    )
    return running_totals.withColumn("start", F.col("start") - F.col(size_col))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.greatest(F.lit(divisor), F.lit(1)))


def _block_count(word_count_col: str, block_words: int) -> Column:
    return _div(F.col(word_count_col) + block_words - 1, block_words)


def _pack_blocks(entries: DataFrame, block_words: int) -> DataFrame:
    """Split each source's word stream at document and block boundaries, truncating it at the source's quota."""
    doc_start = F.col("repeat") * F.col("source_size") + F.col("start")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    end = F.least(doc_end, block_start + block_words)
    last_repeat = _div(F.col("quota") - F.col("start") - 1, F.col("source_size"))
    return (
        entries.where((F.col("size") > 0) & (F.col("start") < F.col("quota")))
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), last_repeat)))
        .withColumn(
            "block",
            F.explode(
                F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
            ),
        )
        .withColumns(
            {
                "offset": start - block_start,
                "first_word": start - doc_start,
                "n_words": end - start,
            }
        )
        .select(
            "source_no",
            "block",
            "offset",
            "entry",
            "key",
            "repeat",
            "first_word",
            "n_words",
        )
    )


def _sample_block_counts(
    pieces: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample the ``count`` of blocks that each shard takes from each source.

    Each block adds one to its source's count in a random shard. Given the shard sizes, the counts
    are then multinomial draws conditioned on summing to the source quotas. Without that constraint
    a source could miss its target or exceed its cap.
    """
    (num_blocks,) = sources.agg(
        total(_block_count("quota", config.block_words))
    ).first()
    num_shards = max(round(num_blocks / config.blocks_per_shard), 1)
    shard = F.pmod(
        F.xxhash64(F.lit(config.seed), "source_no", "block"), F.lit(num_shards)
    )
    return (
        pieces.where(F.col("offset") == 0)
        .groupBy("source_no", shard.alias("shard"))
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a block to each ``slot`` of each shard. Each source completes an epoch before it repeats."""
    draw = F.col("draw")
    blocks_per_epoch = F.greatest(
        _block_count("source_size", config.block_words), F.lit(1)
    )
    epoch_start = draw - draw % blocks_per_epoch
    epoch_size = F.least(
        blocks_per_epoch, _block_count("quota", config.block_words) - epoch_start
    )
    key = F.xxhash64(F.lit(config.seed), "source_no", epoch_start)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(key, draw), "source_no", draw
    )
    return (
        lookup_join(
            _with_start_offset(counts, ["shard"], "count"), sources, ["source_no"]
        )
        .withColumn(
            "draw", F.explode(F.sequence("start", F.col("start") + F.col("count") - 1))
        )
        .withColumn("slot", F.row_number().over(shard_window) - 1)
        .withColumn(
            "block", epoch_start + permute_index(draw - epoch_start, epoch_size, key)
        )
        .select("shard", "slot", "source_no", "block")
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of 0 to ``count - 1``, without a lookup table or sort.

    Uses the swap-or-not shuffle from Hoang, Morris and Rogaway, "An Enciphering Scheme Based on a Card
    Shuffle" (2012): each round pairs up the indices, and a pseudorandom bit decides whether each pair swaps.
    """

    def permute(size: Column) -> Column:
        def swap_or_not(position: Column, round_key: Column) -> Column:
            partner = F.pmod(F.pmod(round_key, size) - position, size)
            return F.when(
                F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
            ).otherwise(position)

        round_keys = F.transform(
            F.array_repeat(key, _SHUFFLE_ROUNDS),
            lambda base_key, i: F.xxhash64(base_key, i),
        )
        return F.aggregate(round_keys, index.cast("bigint"), swap_or_not)

    return let(count, permute)


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target`` and total sampled words (``taken``)."""
    sampled_counts = plan.pieces.groupBy("entry").agg(F.sum("n_words").alias("taken"))
    joined = plan.entries.join(sampled_counts, "entry", "left")
    return joined.select(
        "doc_id", "size", "source_size", "target", coalesce_zero("taken").alias("taken")
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Materialise a plan built from ``docs`` as blocks with ``shard``, ``slot``, ``source`` and ``words``."""
    # Split each document once for all its pieces. Duplicate rows have separate entries, so the collected list stays small.
    span_struct = F.struct("shard", "slot", "offset", "first_word", "n_words")
    spans_by_entry = plan.pieces.groupBy("entry", "key").agg(
        F.collect_list(span_struct).alias("places")
    )

    def slice_spans(words: Column) -> Column:
        return F.transform(
            "places",
            lambda span: span.withField(
                "words",
                F.slice(
                    words, span.first_word.cast("int") + 1, span.n_words.cast("int")
                ),
            ),
        )

    sorted_spans = F.array_sort(F.collect_list(F.struct("offset", "words")))
    return (
        lookup_join(
            spans_by_entry, to_keyed_rows(docs).dropDuplicates(["key"]), ["key"]
        )
        .select("row.source", F.inline(let(extract_words("row.text"), slice_spans)))
        .groupBy("shard", "slot", "source")
        .agg(F.flatten(sorted_spans["words"]).alias("words"))
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Materialise a plan built from ``docs`` as documents with their original columns, one row per sampled occurrence.

    Rows are partitioned and sorted by the shard and slot of their first word. The document that
    reaches a source's target is truncated after its last sampled word.
    """
    start_position = F.min_by(F.struct("shard", "slot", "offset"), "first_word").alias(
        "opening"
    )
    samples = plan.pieces.groupBy("entry", "key", "repeat").agg(
        start_position, F.sum("n_words").cast("int").alias("n_words")
    )
    # Group by shard so that a row's text is shuffled to each shard only once, however often it repeats.
    samples_by_shard = (
        samples.join(plan.entries.select("entry", "size"), "entry")
        .groupBy("key", "opening.shard")
        .agg(F.collect_list(F.struct("opening", "n_words", "size")).alias("uses"))
    )
    spaced_words = extract_words("row.text", rf"\G\s*{WORD_PATTERN}")
    truncated_text = F.when(
        F.col("n_words") < F.col("size"),
        F.array_join(F.slice(spaced_words, 1, "n_words"), ""),
    )
    ordered = (
        samples_by_shard.join(to_keyed_rows(docs).dropDuplicates(["key"]), "key")
        .repartition("shard")
        .select("row", F.inline("uses"))
        .select(
            "opening",
            F.col("row")
            .withField("text", F.coalesce(truncated_text, "row.text"))
            .alias("row"),
        )
        .sortWithinPartitions("opening")
    )
    return with_text(ordered.select("row.*"), F.col("text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling through 5, 2, 1."""
    return count_sampled_words(
        plan_mix(
            read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
        )
    )
