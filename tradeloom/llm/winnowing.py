"""Document fingerprinting by winnowing, implemented entirely with Spark SQL expressions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Every n-gram of ``gram`` words is hashed, and the minimum of each sliding window of ``window``
hashes is selected along with its position. Two texts that share ``window + gram - 1`` consecutive words
are guaranteed to share a selected hash, and shared passages shorter than ``gram`` words are not detected.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.llm.corpus import (
    WORD_PATTERN,
    let,
    read_corpus,
    text_or_empty,
    extract_words,
)
from tradeloom.operators.chunks import Chunks

# array_append copies the array, so restart the rolling hash after this many n-grams to bound the cost.
_GRAMS_PER_ROLL = 16
_LOW_32_BITS_MASK = 2**32 - 1


def fingerprint(
    text: Column | str, gram: int = 5, window: int = 6, unit: str = WORD_PATTERN
) -> Column:
    r"""Return the full text's selected hashes in order, as structs of zero-based token ``position`` and ``hash``.

    Tokens are the matches of the ``unit`` regex in the lowercased text: words by default, or characters
    with ``\S``. Ties within a window go to the rightmost hash. Text with fewer than ``gram`` tokens forms
    one n-gram, fewer than ``window`` hashes form one window, and null or blank text has an empty
    fingerprint. Time and memory are linear in text length. The result is a column expression, so rows
    and other columns are unaffected.
    """
    if not 1 <= gram < 64 or window < 1:
        raise ValueError("a gram has 1 to 63 units, and a window at least one hash")

    def winnow(token_hashes: Column) -> Column:
        selected = let(
            _rolling_hashes(token_hashes, gram),
            lambda hashes: _window_minima(hashes, window),
        )
        return F.when(F.array_size(token_hashes) > 0, selected).otherwise(F.array())

    return let(
        F.transform(
            extract_words(F.lower(text), unit), lambda token: F.xxhash64(token)
        ),
        winnow,
    )


def _rolling_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial rolling hash of each n-gram.

    Each step rotates the previous hash, removes the oldest token and adds the next one.
    """
    gram_count = F.greatest(F.array_size(token_hashes) - gram + 1, F.lit(1))

    def update_hash(previous: Column, delta: Column) -> Column:
        return _rotate_left(previous, 1).bitwiseXOR(delta)

    def hash_segment(start: Column) -> Column:
        initial_hash = F.aggregate(
            F.slice(token_hashes, start, gram), F.lit(0).cast("bigint"), update_hash
        )
        n_steps = F.least(gram_count - start, F.lit(_GRAMS_PER_ROLL - 1))
        outgoing = F.slice(token_hashes, start, n_steps)
        incoming = F.slice(token_hashes, start + gram, n_steps)
        deltas = F.zip_with(
            outgoing, incoming, lambda old, new: _rotate_left(old, gram).bitwiseXOR(new)
        )
        return F.aggregate(
            deltas,
            F.array(initial_hash),
            lambda acc, delta: F.array_append(
                acc, update_hash(F.element_at(acc, -1), delta)
            ),
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), gram_count, F.lit(_GRAMS_PER_ROLL)), hash_segment
        )
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _window_minima(hashes: Column, window: int) -> Column:
    """Return the distinct sliding-window minima with their positions.

    Hashes are compared by their upper 32 bits. The lower 32 bits of the sort key hold the inverted
    position, so ties go to the rightmost hash.
    """
    minima = F.transform(
        hashes, lambda value, position: value.bitwiseOR(_LOW_32_BITS_MASK) - position
    )
    width = 1
    while width < window:
        shift = min(width, window - width)
        minima = let(minima, partial(_min_with_shifted, shift=shift))
        width = width + shift

    def decode_entry(sort_key: Column) -> Column:
        position = F.bitwise_not(sort_key).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            position.alias("position"), F.get(hashes, position).alias("hash")
        )

    n_windows = F.greatest(F.array_size(hashes) - window + 1, F.lit(1))
    return F.transform(F.array_distinct(F.slice(minima, 1, n_windows)), decode_entry)


def _min_with_shifted(values: Column, shift: int) -> Column:
    return F.zip_with(
        values,
        F.slice(values, shift + 1, F.array_size(values)),
        lambda x, y: F.least(x, y),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, ignoring positions, or 1 if both are empty."""
    n_shared = F.array_size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            n_shared, F.array_size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` entries, with hashes in hexadecimal."""
    return F.concat_ws(
        ",",
        F.transform(
            entries,
            lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
        ),
    )


def measure_edit_sensitivity(
    docs: DataFrame, gram: int = 5, window: int = 6
) -> DataFrame:
    """Measure how well fingerprints distinguish a half-rewritten copy of each document from an unrelated one.

    Documents are ordered by ``doc_id`` and then text, both descending with null IDs last, and the last
    wraps around to the first. Each text is edited by replacing its second half with a prefix of the
    next text, up to the same length. ``near_edited`` and ``near_next`` are its Jaccard similarities to
    the edited text and the next text.

    Null text is treated as empty, and a single document is its own successor. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows. The texts are shuffled once.
    """
    sort_cols = ["chunk", "is_own", "doc_id", "text"]
    chunk_window = Window.partitionBy("chunk").orderBy(*sort_cols[1:])
    text = F.col("text")
    original_fingerprint = F.col("own")
    edited_fingerprint = F.col("edited")
    half_length = F.shiftright("n_chars", 1)
    return (
        _build_overlapping_chunks(docs.select("doc_id", text_or_empty().alias("text")))
        .repartition("chunk")
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"own": fingerprint(text, gram, window), "n_chars": F.length(text)}
        )
        .withColumns(
            {
                "next": F.lag(original_fingerprint).over(chunk_window),
                "next_text": F.lag(text).over(chunk_window),
            }
        )
        .where("is_own")
        .withColumn(
            "edited_text",
            F.concat(
                F.left(text, F.col("n_chars") - half_length),
                F.left("next_text", half_length),
            ),
        )
        .withColumn("edited", fingerprint("edited_text", gram, window))
        .select(
            "doc_id",
            F.col("n_chars").cast("bigint"),
            F.sha2("edited_text", 256).alias("edited_sha256"),
            format_fingerprint(original_fingerprint).alias("fingerprint"),
            format_fingerprint(edited_fingerprint).alias("edited_fingerprint"),
            jaccard_similarity(original_fingerprint, edited_fingerprint).alias(
                "near_edited"
            ),
            jaccard_similarity(original_fingerprint, F.col("next")).alias("near_next"),
        )
    )


def _build_overlapping_chunks(docs: DataFrame) -> DataFrame:
    """Range-partition documents by ID, copying the rows with the last ID of each ``chunk`` into the next chunk."""
    chunks = Chunks(docs, [], ["doc_id"])
    by_chunk = chunks.all_chunks.orderBy("chunk")
    next_chunk = F.coalesce(
        F.lead("chunk").over(by_chunk), F.first("chunk").over(by_chunk)
    )
    # Small enough to window and broadcast: one row per chunk, and the number of chunks is bounded.
    chunk_bounds = (
        chunks.rows.groupBy("chunk")
        .agg(F.max("doc_id").alias("last_id"))
        .withColumn("following", next_chunk)
    )
    is_last = F.col("doc_id").eqNullSafe(F.col("last_id"))
    target_chunks = F.when(is_last, F.array("chunk", "following")).otherwise(
        F.array("chunk")
    )
    return (
        chunks.rows.join(F.broadcast(chunk_bounds), "chunk")
        .select("doc_id", "text", F.posexplode(target_chunks).alias("copy", "chunk"))
        .select("chunk", (F.col("copy") == 0).alias("is_own"), "doc_id", "text")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to a half-rewritten copy and to the next document."""
    return measure_edit_sensitivity(read_corpus(spark, data_dir, "documents"))
