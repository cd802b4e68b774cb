"""Strict parsing of JSON whose values may be scalars, arrays or unexpected types."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    schema_of_variant,
    to_variant_object,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from grantlens.functions.evaluation_order import bind

# Types to which any JSON object, or any JSON array, can be cast without copying its content.
ANY_OBJECT = "struct<>"
ANY_ARRAY = "array<struct<>>"


@dataclass(frozen=True, eq=False)
class Json:
    """A lazy reference to a path in a variant column. Nothing is copied until a value is extracted."""

    root: Column
    start: str = "$"
    names: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Json:
        return Json(self.root, self.start, (*self.names, name))

    def cast(self, data_type: str) -> Column:
        """Cast the value to `data_type`, returning null if it is missing or has an incompatible type.

        Members are accessed by casting to nested structs, because Spark is several times slower at
        resolving a JSON path that does not exist, and most members of a statement are optional.
        """
        for name in reversed(self.names):
            data_type = f"struct<`{name}`:{data_type}>"
        if (self.start, data_type) == ("$", "variant"):
            return self.root
        return reduce(
            getitem, self.names, try_variant_get(self.root, self.start, data_type)
        )

    def exists(self) -> Column:
        """Check whether a value exists at this path. A JSON null counts as a value."""
        return self.cast("variant").isNotNull()

    def is_object(self) -> Column:
        return self.cast(ANY_OBJECT).isNotNull()

    def is_array(self) -> Column:
        return self.cast(ANY_ARRAY).isNotNull()

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return when(
            schema_of_variant(self.cast("variant")) == "STRING", self.cast("string")
        )

    def scalar(self) -> Column:
        """Return a string, number or boolean as a string, or null for any other type."""
        return when(~self.is_object() & ~self.is_array(), self.cast("string"))

    def elements(self, data_type: str = "variant") -> Column:
        """Return the array's elements as `data_type`, wrapping a non-array value in a single-element array."""
        return coalesce(self.cast(f"array<{data_type}>"), array(self.cast(data_type)))

    def entries(self) -> Column:
        """Return the scalars in `elements` as strings. The result is never null.

        Objects and arrays also cast to strings, so the few values starting with { or [ get an extra type check.
        """
        objects = self.elements(ANY_OBJECT)
        arrays = self.elements(ANY_ARRAY)

        def is_scalar(text: Column, index: Column) -> Column:
            is_nested = F.ascii(text).isin(ord("{"), ord("[")) & (
                objects[index].isNotNull() | arrays[index].isNotNull()
            )
            return text.isNotNull() & ~is_nested

        return F.filter(self.elements("string"), is_scalar)

    def members(self) -> Column:
        """Return the object's members as (key, value) structs, or an empty array (never null) for non-objects."""
        return coalesce(map_entries(self.cast("map<string,variant>")), array())

    def with_member(self, name: str, value: Column) -> Column:
        """Return this object as a variant with `name` set to the variant `value`, or removed if `value` is null."""
        other_members = map_filter(
            self.cast("map<string,variant>"), lambda key, _: key != name
        )
        new_member = map_filter(
            create_map(lit(name), value), lambda _, val: val.isNotNull()
        )
        return to_variant_object(map_concat(other_members, new_member))


def read_json(text: Column, reader: Callable[[Json], Column]) -> Column:
    """Parse `text` once and apply `reader`. Return null unless the text is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text
    is parsed inside an array, followed by its own hash as a sentinel. The sentinel is the second
    element only if the text is a single, complete value.
    """
    sentinel = array(xxhash64(text)).cast("string")
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return bind(
        parsed,
        lambda pair: when(
            Json(pair, "$[1]").cast("string") == sentinel, reader(Json(pair, "$[0]"))
        ),
    )
