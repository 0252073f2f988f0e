"""Joins and groups in which one key may hold much of the data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickwin.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# A lookup is broadcast only if it is within both limits.
BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

# A key with more rows than this is split over several tasks.
ROWS_PER_TASK = 2_000_000

# The most keys to split. Any further key is smaller than all of these, so holds a tiny share.
_MAX_HOT_KEYS = 100_000

_ELEMENT_BYTES = {
    "byte": 1,
    "short": 2,
    "integer": 4,
    "float": 4,
    "long": 8,
    "double": 8,
}


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An inner or left join (semi and anti too) to a table with few rows per key.

    The lookup is measured, so it should be stored or cached. A small one is broadcast, and ``rows``
    stay where they are. Otherwise the rows of hot keys are salted, and only those keys' entries are
    copied to every salt. Rows with a null key match nothing, so they are spread over all tasks. A
    salt is a hash of the row, so a task that is run again picks the same.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)

    salt, salts = (
        make_unique_column_name(name, rows, lookup) for name in ("salt", "salts")
    )
    hot = broadcast(materialize(_compute_hot_key_salts(rows, keys, salts), "hot-keys"))
    hashable = [f"`{name}`" for name, kind in rows.dtypes if "map<" not in kind]
    row_hash = xxhash64(*hashable)
    salt_count = coalesce(salts, lit(1))
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    own_salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, salt_count))
    every_salt = explode(sequence(lit(0), salt_count - 1))
    salted = rows.join(hot, keys, "left").withColumn(salt, own_salt)
    copied = lookup.join(hot, keys, "left").withColumn(salt, every_salt)
    return salted.join(copied, [*keys, salt], how).drop(salt, salts)


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether a frame has few enough rows and bytes to be sent to every executor. Runs a job."""
    row_bytes = _estimate_bytes(struct("*"), frame.schema)
    count, size = frame.agg(F.count("*"), F.sum(row_bytes)).first()
    return count <= BROADCAST_ROWS and (size or 0) <= MAX_BROADCAST_BYTES


def make_unique_column_name(name: str, *frames: DataFrame) -> str:
    """A name for a working column that clashes with no column of these frames."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    bounded: Transform,
    oversized: Transform,
) -> DataFrame:
    """Apply ``bounded`` to the groups of up to ``limit`` rows and ``oversized`` to all others.

    The first may hold a group in one task. The second must give the same result without doing so,
    and is run only if there is such a group. Keys must not be null.
    """
    sizes = rows.groupBy(*keys).count()
    large = materialize(
        sizes.filter(col("count") > limit).select(*keys), "large-groups"
    )
    if large.isEmpty():
        return bounded(rows)
    within, beyond = (
        join_lookup(rows, large, keys, how) for how in ("left_anti", "left_semi")
    )
    return bounded(within).unionByName(oversized(beyond))


def _compute_hot_key_salts(rows: DataFrame, keys: list[str], salts: str) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(ceil(F.count("*") / ROWS_PER_TASK).alias(salts))
        .filter(col(salts) > 1)
        .orderBy(desc(salts))
        .limit(_MAX_HOT_KEYS)
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """About the memory that a value takes in a row: a slot of eight bytes, and its content."""
    slot = lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        content = octet_length(value)
    elif isinstance(kind, StructType):
        content = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind), slot
        )
    elif isinstance(kind, ArrayType) and kind.elementType.typeName() in _ELEMENT_BYTES:
        content = slot + _ELEMENT_BYTES[kind.elementType.typeName()] * array_size(value)
    elif isinstance(kind, ArrayType):
        content = aggregate(
            value, slot, lambda size, x: size + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        keys = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        content = keys + _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    else:
        return slot
    return slot + coalesce(content, lit(0))
