"""Strict reads from JSON documents held as Spark VARIANT values.

A document is parsed once with ``try_parse_json`` (null when the text is not
valid JSON) and fields are then read by path. A count is accepted only when it
is a JSON integer: ``12`` reads as 12, while ``"12"``, ``12.5`` and ``1e2``
read as null, as does a missing field or a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankcast.functions.columns import trim_ws


END_MARK = "end of document 5d0c7e1b"


def parse(text: Column) -> Column:
    """VARIANT of the JSON text, or null when it is not one valid document.

    The parser alone would stop after the first document. Inside an array that
    ends in a mark, anything after it shows: the array is broken, or has other
    than two elements. The lambda keeps this to one parse.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    whole = F.transform(F.array(wrapped), lambda v: F.when(
        (F.size(F.try_variant_get(v, "$", "array<variant>")) == 2)
        & (F.try_variant_get(v, "$[1]", "string") == END_MARK), F.try_variant_get(v, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


def get(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str = "$") -> Column:
    """JSON type of the value at ``path`` as Spark names it (``BIGINT``,
    ``STRING``, ``OBJECT<...>``, ``ARRAY<...>``, ``VOID`` for JSON null), or
    null when absent."""
    return F.schema_of_variant(get(v, path))




def is_json_null(v: Column, path: str = "$") -> Column:
    return F.coalesce(kind(v, path) == F.lit("VOID"), F.lit(False))


def json_int(v: Column, path: str, sql_type: str = "int") -> Column:
    """A JSON integer at ``path`` as ``sql_type``; null for any other JSON type
    or for an integer outside the type's range."""
    return F.when(kind(v, path) == F.lit("BIGINT"), F.try_variant_get(v, path, sql_type))


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, numbers in decimal."""
    return F.when(~is_json_null(v, path), F.try_variant_get(v, path, "string"))


def json_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``ARRAY<VARIANT>``; null when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def json_array_size(v: Column, path: str) -> Column:
    return F.size(json_array(v, path))


def json_object_size(v: Column, path: str) -> Column:
    """Number of fields of the object at ``path``; null when not an object."""
    return F.size(F.try_variant_get(v, path, "map<string,variant>"))


def as_struct(v: Column, ddl: str, path: str = "$") -> Column:
    """Cast the object at ``path`` to a struct type in one navigation; null
    when it is absent, JSON null or not an object. Leaves typed ``variant``
    keep their JSON type for strict reads with :func:`int_of`."""
    return F.try_variant_get(v, path, ddl)


def int_of(leaf: Column, sql_type: str = "int") -> Column:
    """A VARIANT leaf as ``sql_type`` when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(leaf) == F.lit("BIGINT"),
                  F.try_variant_get(leaf, "$", sql_type))


def text_of(leaf: Column) -> Column:
    """A VARIANT leaf as text (numbers in decimal); null for JSON null."""
    return F.when(~F.is_variant_null(leaf), F.try_variant_get(leaf, "$", "string"))


# One club standing as both the feed and the topic carry it; every count is a
# VARIANT leaf so its JSON type can be checked.
STANDING_DDL = ("struct<rank: variant, points: variant, team: struct<name: variant>, "
                "all: struct<played: variant, win: variant, draw: variant, lose: variant, "
                "goals: struct<`for`: variant, against: variant>>>")


def standing_fields(st: str = "st") -> list[Column]:
    """Typed club columns from a standing struct (see ``STANDING_DDL``)."""
    rank = int_of(F.col(f"{st}.rank"))
    return [
        trim_ws(text_of(F.col(f"{st}.team.name"))).alias("name"),
        F.when(rank != 0, rank).alias("rank"),
        int_of(F.col(f"{st}.points")).alias("points"),
        int_of(F.col(f"{st}.all.played")).alias("played"),
        int_of(F.col(f"{st}.all.win")).alias("win"),
        int_of(F.col(f"{st}.all.draw")).alias("draw"),
        int_of(F.col(f"{st}.all.lose")).alias("lose"),
        int_of(F.col(f"{st}.all.goals.for")).alias("goals_for"),
        int_of(F.col(f"{st}.all.goals.against")).alias("goals_against"),
    ]
