"""Detects benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each window of a benchmark item is a set of word shingles with offsets. A document span containing
``needed`` of a window's ``m`` shingles must contain at least one of any ``m - needed + 1`` of them,
so only that many are joined, choosing the rarest in the corpus. Length and position filters prune
the candidates, and the rest are verified shingle by shingle. Shingles are not hashed, so the result
is exact.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tickwin.llm.corpus import (
    select_id_and_text,
    read_corpus_table,
    text_or_empty,
    exclude_documents,
)
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize, releasing_copies

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_KEY = ("doc_id", "text_hash")


@releasing_copies
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment_percent: int = 100,
) -> DataFrame:
    """Find the words in each document covered by a benchmark window, and the matching items.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. An item with
    fewer than ``window_words`` words forms a single window. A window matches a span of equal length
    that has at least ``containment_percent`` percent of its shingles at the same offsets; 100
    requires a word-for-word match.

    Returns ``doc_id``, ``n_words`` and the sorted arrays ``hit_words`` (zero-based positions) and
    ``item_ids``. Null and empty texts have no words. Rows are deduplicated by id and text, and a
    null ``doc_id`` is treated as a regular id. Items with a null id count towards ``hit_words`` but
    are omitted from ``item_ids``. Other columns are ignored. An empty benchmark yields no matches,
    and an empty corpus yields no rows.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must be above 0 and at most 100")
    item_windows = materialize(_item_windows(benchmark, window_words), "item-windows")
    windows = _window_shingle_sets(item_windows, shingle_words, containment_percent)
    window_shingles = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    shared_shingles = materialize(
        _shared_shingles(docs, window_shingles), "shared-shingles"
    )
    prefixes = materialize(
        _prefix_filter_shingles(window_shingles, shared_shingles), "prefixes"
    )
    occurrences = materialize(
        _occurrences(shared_shingles, prefixes, window_words), "occurrences"
    )

    word_positions = explode(sequence("start", col("start") + col("length") - 1))
    matched_words = _collect_sets_by_document(
        occurrences.withColumn("word", word_positions), "word", "hit_words"
    )
    matched_windows = occurrences.select(*_DOCUMENT_KEY, "window").distinct()
    matched_items = _collect_sets_by_document(
        join_lookup(matched_windows, item_windows, ["window"]), "item_id", "item_ids"
    )
    return (
        shared_shingles.select(*_DOCUMENT_KEY, "n_words")
        .unionByName(matched_words, allowMissingColumns=True)
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            *[
                flatten(collect_list(name)).alias(name)
                for name in ("hit_words", "item_ids")
            ],
        )
        .drop("text_hash")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark window, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark).filter("size(hit_words) > 0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    tables = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _words() -> Column:
    lowercase_text = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words")


def _word_ngrams(words: Column, length: Column) -> Column:
    """Return all n-grams of ``length`` words as space-separated strings."""
    starts = sequence(lit(1), size(words) - length + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    length = least(size("words"), lit(window_words))
    return (
        benchmark.select("item_id", _words())
        .filter(size("words") > 0)
        .select("item_id", explode(_word_ngrams(col("words"), length)).alias("window"))
        .distinct()
    )


def _window_shingle_sets(
    item_windows: DataFrame, shingle_words: int, containment_percent: int
) -> DataFrame:
    """Split each distinct window into shingles, capping the shingle width at the window length."""
    words = split("window", " ")
    return (
        item_windows.select("window")
        .distinct()
        .withColumn("length", size(words))
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("shingles", _word_ngrams(words, col("width")))
        .withColumn(
            "needed", ceil(size("shingles") * containment_percent / 100).cast("int")
        )
    )


def _shared_shingles(docs: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Collect shingles shared with the benchmark, per document and width, in one corpus scan."""
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [1]
    benchmark_shingles = window_shingles.select(
        "width", "shingle", lit(True).alias("known")
    ).distinct()
    shingle_parts = [
        when(col("width") > offset, get("words", col("position") + offset))
        for offset in range(widths[-1])
    ]
    doc_shingles = (
        select_id_and_text(docs)
        .select("doc_id", xxhash64("text").alias("text_hash"), _words())
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("width", explode(lit(widths)))
        .select(
            *_DOCUMENT_KEY,
            size("words").alias("n_words"),
            "width",
            "position",
            concat_ws(" ", *shingle_parts).alias("shingle"),
        )
    )
    # Keep each document's first row even if it is unmatched, to preserve the word count.
    is_first = coalesce("position", lit(0)) == 0
    match = when(col("known"), struct("position", "shingle"))
    return (
        join_lookup(
            doc_shingles,
            materialize(benchmark_shingles, "item-shingles"),
            ["width", "shingle"],
            "left",
        )
        .filter(col("known") | is_first)
        .groupBy(*_DOCUMENT_KEY, "n_words", "width")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )


def _prefix_filter_shingles(
    window_shingles: DataFrame, shared_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, such that any match must contain at least one."""
    shingle_counts = (
        shared_shingles.select(explode("matches.shingle").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    shingle_with_count = struct(
        coalesce("count", lit(0)).alias("count"), "shingle", "offset"
    )
    prefix = F.slice("by_rarity", 1, size("shingles") - col("needed") + 1)
    window_cols = ("window", "length", "shingles", "needed")
    return (
        join_lookup(
            window_shingles,
            materialize(shingle_counts, "shingle-counts"),
            ["shingle"],
            "left",
        )
        .groupBy(*window_cols)
        .agg(sort_array(collect_list(shingle_with_count)).alias("by_rarity"))
        .select(*window_cols, inline(prefix))
        .filter(col("count") > 0)
        .drop("count")
    )


def _occurrences(
    shared_shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    matches_before = col("before")
    offset = col("offset")
    start = col("start")
    nearby_matches = F.slice(
        "matches", greatest(matches_before - window_words + 2, lit(1)), 2 * window_words
    )
    probes = shared_shingles.select(
        "*", posexplode("matches").alias("before", "match")
    ).select(
        *_DOCUMENT_KEY,
        "n_words",
        "match.*",
        "before",
        (size("matches") - matches_before - 1).alias("after"),
        nearby_matches.alias("nearby"),
    )
    is_in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    max_overlap = (
        least(matches_before, offset)
        + 1
        + least("after", size("shingles") - offset - 1)
    )
    aligned_matches = F.filter(
        "nearby", lambda x: get("shingles", x.position - start) == x.shingle
    )
    return (
        join_lookup(probes, prefixes, ["shingle"])
        .withColumn("start", col("position") - offset)
        .filter(is_in_bounds & (max_overlap >= col("needed")))
        .filter(size(aligned_matches) >= col("needed"))
        .select(*_DOCUMENT_KEY, "window", "start", "length")
    )


def _collect_sets_by_document(
    df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    return df.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_set(input_col)).alias(output_col)
    )
