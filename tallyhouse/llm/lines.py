"""Line deduplication within edit distance 1, by joining on deletion neighbourhoods. Uses only built-in Spark functions.

Two lines are within one edit if both have the form ``prefix + x + suffix``, where x is at most one character. Each
line is therefore keyed by the hash of ``prefix`` and ``suffix`` at every deletion and insertion position.
All lines that share a key are neighbours, so each only needs to be compared with the earliest one.

One key per character of the corpus would be too expensive, so candidates are pruned by deleting whole segments
first: each half of a line, then each part of a half. If no other line matches outside a segment, none of the
variants inside it can match, so they are not generated. This pruning causes no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    md5,
    posexplode,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    document_key,
    bloom_prefilter,
    stored,
    with_row_struct,
)
from tallyhouse.operators.skew import lookup

MAX_EDITS = 1

_MIN_PARTS_PER_HALF = 16


def find_duplicate_lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """Find lines that are within one edit of an earlier line in the input.

    Returns the document key ``doc``, the zero-based ``line_no`` and the edit ``distance`` to the earlier line (0
    if there is an exact match). Exact duplicates are detected by a 128-bit digest. See :func:`drop_duplicate_lines`.
    """
    texts = documents.select(document_key(), "text")
    lines = texts.select(
        "doc", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    eligible = lines.where(
        col("line").rlike(WORD_PATTERN) & (length("line") >= min_chars)
    )
    hashed_lines = stored(
        eligible.select(
            struct("doc", "line_no").alias("place"),
            unhex(md5("line")).alias("digest"),
            array(*(half.key for half in _half_segments(col("line")))).alias("keys"),
        )
    )
    distinct_lines = stored(
        hashed_lines.groupBy("digest").agg(
            *map(expr, ("min(place) as place", "first(keys) as keys", "count(*) as n"))
        )
    )
    duplicate_digests = distinct_lines.where("n > 1").select(
        "digest", col("place").alias("earliest")
    )
    exact_duplicates = lookup(
        hashed_lines.drop("keys"), duplicate_digests, "digest", "inner", ["place"]
    ).where("place != earliest")
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(texts, distinct_lines)
    )
    return exact_duplicates.select("place.*", lit(0).alias("distance")).unionByName(
        near_duplicates.select("place.*", "distance")
    )


def drop_duplicate_lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove every line that is within one insertion, deletion or substitution of an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by line number. Matching runs
    against the original input, so the earlier line may itself be removed. Blank lines and lines shorter than
    ``min_chars`` code points are excluded from matching and always kept.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``n_near``
    (removed lines with no earlier exact match). A null text stays null and has no lines. Rows with the same ID and
    text count as one document and get the same result; other rows sharing an ID are ordered by a hash of the text.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _rewrite_documents(documents.select("doc_id", "text"), min_chars).select(
        "row.doc_id",
        "text",
        coalesce(array_size(_split_lines("row.text")), lit(0))
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
        zeroifnull("n_near").alias("n_near"),
    )


def deduplicate_document_lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """Deduplicate like :func:`drop_duplicate_lines`, keeping all columns and dropping rows that lose all their words."""
    deduplicated = _rewrite_documents(documents, min_chars).where(
        isnull("removed") | col("text").rlike(WORD_PATTERN)
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(documents: DataFrame, min_chars: int) -> DataFrame:
    agg_exprs = [
        collect_list("line_no").alias("removed"),
        count_if(col("distance") > 0).alias("n_near"),
    ]
    removals = stored(
        find_duplicate_lines(documents, min_chars).groupBy("doc").agg(*agg_exprs)
    )
    # Don't broadcast the removals: they grow with the corpus and take 20x their stored size in memory.
    # A shuffle hash join avoids sorting the texts.
    joined = with_row_struct(documents).join(
        removals.hint("shuffle_hash"), "doc", "left"
    )
    with_lines = joined.withColumns(
        {"lines": _split_lines("row.text"), "removed": array_distinct("removed")}
    )
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    # Bind the lines to a lambda argument so the optimizer doesn't re-split the text for every line.
    rewritten_text = transform(
        array("lines"),
        lambda lines: array_join(transform(keep_indices, lambda i: lines[i]), "\n"),
    )
    return with_lines.withColumn(
        "text", when(isnull("removed"), col("row.text")).otherwise(rewritten_text[0])
    )


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for each line that matches another line outside one of its ``halves``."""
    halves = distinct_lines.select("place", posexplode("keys").alias("half", "key"))
    matched_halves = (
        _filter_duplicate_keys(halves)
        .groupBy("place")
        .agg(collect_list("half").alias("halves"))
    )
    matches_by_doc = stored(
        matched_halves.groupBy("place.doc").agg(
            collect_list(struct("place", "halves")).alias("wanted")
        )
    )
    candidate_docs = bloom_prefilter(texts, matches_by_doc, "doc").join(
        matches_by_doc, "doc"
    )
    candidates = candidate_docs.select(
        _split_lines("text").alias("lines"), "wanted"
    ).select("lines", inline("wanted"))
    return stored(
        candidates.select(
            "place", "halves", get("lines", col("place.line_no")).alias("line")
        ).distinct()
    )


def _find_near_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return ``place`` and the verified ``distance`` for each candidate that shares a variant with an earlier one."""
    exploded = candidates.withColumn("half", explode("halves"))
    halves = exploded.select(
        "place", array(*_half_segments(col("line")))[col("half")].alias("stretch")
    )
    # The cube root balances hashing a half once per part against hashing a part once per character.
    width = col("stretch.width")
    parts = _split_segments(
        halves, least(width, greatest(lit(_MIN_PARTS_PER_HALF), ceil(2 * cbrt(width))))
    )
    variants = stored(
        _split_segments(_filter_duplicate_keys(stored(parts)), width).select(
            "place", "key", "stretch.start"
        )
    )

    earliest_by_key = (
        variants.groupBy("key")
        .agg(F.min("place").alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    matches = lookup(variants, earliest_by_key, "key", "inner", ["place"]).where(
        "place != earliest"
    )
    pairs = stored(
        matches.groupBy("place", "earliest").agg(F.min("start").alias("start"))
    )
    texts = candidates.select("place", "line")
    line_pairs = lookup(
        pairs, texts.toDF("earliest", "original"), "earliest", "inner", ["place"]
    ).join(texts, "place")
    distances = line_pairs.select(
        "place", _edit_distance_at("line", "original", col("start")).alias("distance")
    )
    return distances.where(col("distance") <= MAX_EDITS).distinct()


def _edit_distance_at(left_col: str, right_col: str, start: Column) -> Column:
    """Return the edit distance of two lines that match before and after the character at ``start``, otherwise null.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so only the differing part is passed to it.
    """
    suffix_len = greatest(length(left_col), length(right_col)) - start - 1
    affixes_match = (left(left_col, start) == left(right_col, start)) & (
        right(left_col, suffix_len) == right(right_col, suffix_len)
    )
    differing_parts = (
        substring(line, start + 1, length(line) - start - suffix_len)
        for line in (left_col, right_col)
    )
    return when(affixes_match, levenshtein(*differing_parts))


def _filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once."""
    duplicate_keys = stored(df.groupBy("key").count().where("count > 1").select("key"))
    return lookup(
        bloom_prefilter(df, duplicate_keys, "key"),
        duplicate_keys,
        "key",
        "left_semi",
        ["place"],
    )


def _split_segments(segments: DataFrame, num_parts: Column) -> DataFrame:
    """Explode each segment in the ``stretch`` column into ``num_parts`` subsegments, one per row."""
    with_part_counts = segments.where("stretch.width > 0").select(
        "place", "stretch", num_parts.cast("long").alias("parts")
    )
    exploded = with_part_counts.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    subsegment = _narrow_segment(col("stretch"), col("part"), col("parts"))
    return exploded.select("place", subsegment.alias("stretch")).withColumn(
        "key", col("stretch.key")
    )


def _half_segments(line: Column) -> list[Column]:
    """Return both halves of a line at its actual length, and both at length + 1 to allow for a missing character."""
    full_segments = (
        _segment_struct(xxhash64(width), lit(0), width, line)
        for width in (length(line), length(line) + 1)
    )
    return [
        _narrow_segment(segment, lit(half).cast("long"), lit(2))
        for segment in full_segments
        for half in (0, 1)
    ]


def _narrow_segment(segment: Column, part_idx: Column, num_parts: Column) -> Column:
    """Narrow a segment to one of its parts, hashing the other parts into the key."""
    start, end = (
        floor(segment.width * boundary / num_parts).cast("int")
        for boundary in (part_idx, part_idx + 1)
    )
    text_end = end - segment.width + length(segment.text)
    prefix = substring(segment.text, 1, start)
    suffix = substring(segment.text, text_end + 1, segment.width)
    key = xxhash64(segment.key, start, prefix, suffix)
    return _segment_struct(
        key,
        segment.start + start,
        end - start,
        substring(segment.text, start + 1, text_end - start),
    )


def _segment_struct(key: Column, start: Column, width: Column, text: Column) -> Column:
    """Build a segment: the hash of the rest of the line, its extent, and its text (possibly one character short)."""
    return struct(
        key.alias("key"), start.alias("start"), width.alias("width"), text.alias("text")
    )


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")
