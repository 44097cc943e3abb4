"""Operators for nested and recursive data.

Documents arrive as JSON text. They are parsed with declared schemas. A
recursive list (a module's ``childs``) cannot be a recursive ``StructType``,
so several levels are declared at once, the lists of the deepest as raw JSON.
The levels are walked with ``posexplode``; only what lies deeper than the
declared ones is parsed again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import settle


def explode_columns(df: DataFrame, columns: Sequence[str], with_position: bool = False) -> DataFrame:
    """Explode list columns one after another (their cross product).

    An empty or null list keeps one row with null, as ``posexplode_outer``
    does. With ``with_position`` the 0-based index lands in ``<col>_pos``.
    """
    out = df
    for c in columns:
        rest = [F.col(f"`{x}`") for x in out.columns if x != c]
        if with_position:
            out = out.select(*rest, F.posexplode_outer(F.col(f"`{c}`")).alias(f"{c}_pos", c))
        else:
            out = out.select(*rest, F.explode_outer(F.col(f"`{c}`")).alias(c))
    return out


def json_unnest(df: DataFrame, column: str, element: T.StructType, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per element of a JSON array text (``json_array_elements``).

    Null, ``[]`` or unparsable text gives no row. Element fields become
    columns next to ``keep``.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != column])
    parsed = F.from_json(F.col(column), T.ArrayType(element))
    return df.select(*keep, F.inline(parsed))


def unnest_zip(df: DataFrame, left: Column, right: Column, names: tuple[str, str], keep: Sequence[str] = (),
               position: str = "position") -> DataFrame:
    """Pair two lists of one row by position, from 0; the shorter is padded with null, and a null list is empty.

    A row whose lists are both empty gives no row.
    """
    kinds = df.select(left.alias("a"), right.alias("b")).schema
    # one null list would make the whole zip null
    sides = [F.coalesce(c, F.array().cast(k.dataType)).alias(n) for c, k, n in zip((left, right), kinds, names, strict=True)]
    return df.select(*keep, F.posexplode(F.arrays_zip(*sides)).alias(position, "_pair")).select(*keep, position, "_pair.*")


def json_unnest_zip(df: DataFrame, left: str, left_element: T.DataType, right: str,
                    right_element: T.DataType, keep: Sequence[str] = ()) -> DataFrame:
    """Pair two JSON arrays of one row by position, as ``unnest_zip`` does; text that is no array counts as null."""
    return unnest_zip(df, F.from_json(left, T.ArrayType(left_element)), F.from_json(right, T.ArrayType(right_element)),
                      (left, right), keep).drop("position")


def json_type(df: DataFrame, column: str) -> T.DataType:
    """The type that holds every value of a JSON text column, found in the data.

    Fields whose values differ in type, or are always null, become text. Text that isn't JSON doesn't count.
    """
    found = df.select(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    return T.DataType.fromDDL(re.sub(r"\b(VOID|VARIANT)(?=[,>]|$)", "STRING", re.sub(r"\bOBJECT(?=<)", "STRUCT", found)))


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Every field of every nested record as a column of its own, named by its path; lists stay as they are.

    Where two paths give the same name, the later ones get a number: ``a.b``, ``a.b_2``. A null record has null fields.
    """
    columns, taken = [], set()

    def walk(value: Column, kind: T.DataType, path: str) -> None:
        if isinstance(kind, T.StructType) and len(kind):
            for field in kind:
                walk(value[field.name], field.dataType, f"{path}{separator}{field.name}")
            return
        name = next(n for n in chain([path], (f"{path}_{i}" for i in count(2))) if n.lower() not in taken)
        taken.add(name.lower())
        columns.append(value.alias(name))

    for field in df.schema:
        walk(F.col(f"`{field.name}`"), field.dataType, field.name)
    return df.select(*columns)


def tree_type(fields: Sequence[T.StructField], children: str, levels: int = 8) -> T.StructType:
    """The type of a tree's node that declares ``levels`` levels; the lists of children of the last one stay raw JSON."""
    below = T.ArrayType(T.StringType())
    for _ in range(levels):
        node = T.StructType([*fields, T.StructField(children, below)])
        below = T.ArrayType(node)
    return node


def walk_tree(roots: DataFrame, children: str, child_columns: Callable[[Column, Column, T.StructType], dict[str, Column]],
              node: T.StructType, max_depth: int | None = None) -> DataFrame:
    """Breadth-first walk of a recursive structure; returns every node at every depth, without its list of children.

    ``roots`` are the nodes at depth 0, whose column ``children`` holds a list of nodes of a ``tree_type``, here
    ``node``. ``child_columns(child, position, type)`` gives all other columns for one child (``position`` is 0-based).

    In each step a node emits itself and its children, so all declared levels run as one pipelined plan, and a
    list that has been emitted is carried no further. After that the result goes to the shared work folder. Nodes
    that still have children, as raw JSON, are parsed and walked on. There is no silent limit to the depth:
    ``max_depth`` raises instead of leaving nodes out.
    """
    columns = [c for c in roots.columns if c != children]

    def step(df: DataFrame, with_self: bool = True) -> DataFrame:
        child_type = df.schema[children].dataType.elementType
        items = F.coalesce(F.col(children), F.array().cast(T.ArrayType(child_type)))
        if with_self:
            items = F.concat(F.array(F.lit(None).cast(child_type)), items)
        at = F.col("_at") - int(with_self)
        rows = df.select(*columns, F.posexplode(items).alias("_at", "_child")).where((at < 0) | F.col("_child").isNotNull())
        values = child_columns(F.col("_child"), at, child_type)
        return rows.select(*[F.when(at < 0, F.col(c)).otherwise(values[c]).alias(c) for c in columns],
                           F.col("_child")[children].alias(children))

    out, current, depth = [], roots, 0
    while True:
        current, depth = step(current, with_self=not out), depth + 1
        while isinstance(current.schema[children].dataType.elementType, T.StructType):
            current, depth = step(current), depth + 1
        current = settle(current)
        out.append(current.select(*columns))
        current = current.where(F.exists(children, lambda raw: raw.startswith("{")))
        if current.isEmpty():
            break
        if max_depth is not None and depth >= max_depth:
            raise ValueError(f"tree deeper than max_depth={max_depth}")
        current = current.withColumn(children, F.transform(
            children, lambda raw: F.when(raw.startswith("{"), F.from_json(raw, node))))
    return reduce(DataFrame.unionByName, out)
