"""Segment words into SentencePiece pieces in pure Spark SQL, using joins and a fold.

A word's substrings, up to the maximum piece length, are joined to the piece table. The matches form
the edges of the word's lattice, and a Viterbi fold over them finds the best path.

For each position, the fold stores the last edge of the best path ending there. For a unigram model,
that is the highest-scoring path. BPE scores are merge ranks and cannot meaningfully be summed, so
the best last edge is instead the longest one whose merge applies, as determined by the edge stored
at its split point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    least,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tickwin.llm.piece_model import PieceModel
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to rows, which must be distinct and have a non-empty, normalized ``word``.

    Input already partitioned by word is not reshuffled. The fold is quadratic in word length.
    """
    pieces = materialize(
        words.sparkSession.createDataFrame(model.piece_table()), "pieces"
    )
    max_piece_length = max(map(len, model.pieces))
    start = col("start")
    stop = col("stop")
    length = F.length("word")
    stops = sequence(start + 1, least(start + max_piece_length, length))
    substrings = (
        words.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("stop", explode(stops))
        .withColumn("piece", substring("word", start + 1, stop - start))
    )
    if model.is_bpe:
        step = _bpe_step
        edge_fields = [(start + col("split")).alias("joint"), "place", "low", "high"]
    else:
        score = coalesce("score", lit(model.unknown_score))
        step = _unigram_step
        edge_fields = [score.alias("score")]
    edge = struct("stop", "start", "id", *edge_fields)
    # Seed the fold with the only edge that ends at position 1, which always sorts first.
    last_edges = aggregate("edges", array(get("edges", 0)), step)
    return (
        join_lookup(substrings, pieces, ["piece"], "left")
        # Keep out-of-vocabulary characters as edges with a null id.
        .filter(col("id").isNotNull() | (stop == start + 1))
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(edge)).alias("edges"))
        .select(*words.columns, _backtrack(last_edges, model).alias("ids"))
    )


def _unigram_step(best: Column, edge: Column) -> Column:
    """Apply one Viterbi update. ``best[n - 1]`` ends at position n and holds its path's score."""
    path_score = coalesce(get(best, edge.start - 1).score, lit(0.0)) + edge.score
    is_better = (size(best) < edge.stop) | (path_score > get(best, edge.stop - 1).score)
    updated = concat(
        F.slice(best, 1, edge.stop - 1), array(edge.withField("score", path_score))
    )
    return when(is_better, updated).otherwise(best)


def _bpe_step(best: Column, edge: Column) -> Column:
    """Append ``edge`` if it is the first valid edge ending at its position.

    Edges to a position arrive longest first. The last is a single character and needs no merge.
    """
    left_tree_index = get(best, edge.joint - 1).place
    is_valid = (edge.stop == edge.start + 1) | (
        (left_tree_index >= edge.low) & (left_tree_index < edge.high)
    )
    is_best = (size(best) < edge.stop) & is_valid
    return when(is_best, concat(best, array(edge))).otherwise(best)


def _backtrack(last_edges: Column, model: PieceModel) -> Column:
    def make_state(position: Column, ids: Column) -> Column:
        return struct(position.alias("position"), ids.alias("ids"))

    def step(state: Column, edge: Column) -> Column:
        fallback_ids = _fallback_ids(substring("word", edge.stop, 1), model)
        ids = when(edge.id.isNull(), fallback_ids).otherwise(array(edge.id))
        next_state = make_state(edge.start, concat(ids, state.ids))
        return when(edge.stop == state.position, next_state).otherwise(state)

    initial_state = make_state(F.length("word"), array().cast("array<int>"))
    return aggregate(reverse(last_edges), initial_state, step).ids


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    if model.first_byte_id is None:
        return array(lit(model.unknown_id))
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
    )
