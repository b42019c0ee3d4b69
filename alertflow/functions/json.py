"""Column expressions over JSON held as Spark ``VARIANT`` values.

Validation has to tell a missing key from an explicit ``null`` and must never
coerce types (``"10"`` is not an integer, ``true`` is not a number).  ``from_json``
can do neither, so documents are parsed once into ``VARIANT`` and every check
below inspects the variant's runtime type before extracting a value.  All of it
stays JVM-side; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def path_of(*keys: str) -> str:
    """JSONPath for nested object keys; bracket form so keys like ``@version`` work."""
    return "$" + "".join("['" + k + "']" for k in keys)


def parse_document(text: Column) -> Column:
    """Parse text that must hold exactly one JSON document, else SQL NULL.

    ``try_parse_json`` stops after the first complete value and ignores what
    follows, so ``{"a":1} junk`` or two documents on a line would pass.  The
    text is therefore parsed inside ``[<text>, <hash of text>]``: only a single
    complete document leaves the hash as the array's second element, as a line
    cannot contain its own 64-bit hash.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    # Bound by a one-element transform, so that the text is parsed once.
    whole = F.transform(
        F.array(wrapped),
        lambda w: F.when(F.try_variant_get(w, "$[1]", "bigint") == sentinel, F.try_variant_get(w, "$[0]", "variant")),
    )
    return F.get(whole, 0)


def child(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path_of(key), "variant")


def json_type(v: Column) -> Column:
    """Runtime JSON type name (``STRING``, ``BIGINT``, ``VOID`` for null, ``OBJECT<..>`` ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def is_string(v: Column) -> Column:
    """True only for a JSON string; false for other types, null and an absent key."""
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_string_or_null(v: Column) -> Column:
    return json_type(v).isin("STRING", "VOID")


def as_bigint_if_integer(v: Column) -> Column:
    """The value as BIGINT when it is a whole number within 64 bits, else NULL.

    ``10`` and ``10.0`` (stored as DECIMAL(p,0)) and ``1e3`` qualify; ``10.5``,
    ``"10"``, ``true`` and anything beyond 64 bits do not.
    """
    t = json_type(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_double = F.try_variant_get(v, "$", "double")
    whole = (
        t.isin(*INTEGER_TYPES)
        | (t.startswith("DECIMAL(") & t.endswith(",0)"))
        | (t.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)))
    )
    return F.when(whole, as_long)


def is_integer_or_null(v: Column) -> Column:
    return is_json_null(v) | as_bigint_if_integer(v).isNotNull()


def as_string(v: Column) -> Column:
    """A JSON string's text; NULL for anything else (null, absent, other types)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_text(v: Column, written: Column) -> Column:
    """Strings as their exact text, other non-null values as their JSON text, null as NULL.

    ``written`` is the JSON text as the document has it (``7.0``, keys in their order), where it is known.
    """
    return F.when(is_string(v), F.try_variant_get(v, "$", "string")).when(
        ~is_json_null(v), F.coalesce(written, F.to_json(v))
    )


def as_array(v: Column) -> Column:
    """The value as ``ARRAY<VARIANT>`` (elements keep missing-versus-null), NULL otherwise."""
    return F.try_variant_get(v, "$", "array<variant>")


def object_keys(v: Column) -> Column:
    """Member keys of an object, NULL when the value is not an object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
