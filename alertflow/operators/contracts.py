"""The two feed contracts, as data, and their translation into one Spark column.

A contract is a small tree of :class:`Obj`, :class:`Arr`, :class:`Str`,
:class:`Int` and :class:`Anything` nodes.  ``check(contract, doc)`` turns it into
a single expression giving the first failure as ``"<rule>: <path>"`` or NULL for
a valid document.  Checks run in a fixed order: for each object its type, then
its required keys, then its declared properties in order.  Keys an object does
not declare are allowed.  A required key must be present; its value may still
be ``null`` where the type allows it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertflow.functions import json as J


NO_FAULTS = "array<struct<path: string, cause: string>>"


def _fault(path: str, cause: str) -> Column:
    return F.array(F.struct(F.lit(path).alias("path"), F.lit(cause).alias("cause")))


def _none() -> Column:
    return F.array().cast(NO_FAULTS)


class Node:
    def error(self, v: Column, path: Column) -> Column:
        """The first failure of ``v`` as text, or NULL."""
        raise NotImplementedError

    def faults(self, v: Column, path: str) -> Column:
        """Every failure of ``v`` as (path, cause); causes are ``missing`` and ``type``, and array elements share a path."""
        return F.when(self.error(v, F.lit("")).isNotNull(), _fault(path, "type")).otherwise(_none())


@dataclass(frozen=True)
class Anything(Node):
    """Any JSON value, null included."""

    def error(self, v: Column, path: Column) -> Column:
        return F.lit(None).cast("string")


@dataclass(frozen=True)
class Str(Node):
    """A string or null."""

    def error(self, v: Column, path: Column) -> Column:
        return F.when(~J.is_string_or_null(v), F.concat(F.lit("type: "), path, F.lit(" must be a string or null")))


@dataclass(frozen=True)
class Int(Node):
    """A whole number within 64 bits, or null."""

    def error(self, v: Column, path: Column) -> Column:
        return F.when(
            ~J.is_integer_or_null(v), F.concat(F.lit("type: "), path, F.lit(" must be an integer or null"))
        )


@dataclass(frozen=True)
class Prop:
    name: str
    node: Node
    required: bool = False


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.get(F.transform(F.array(value), body), 0)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Obj(Node):
    """A JSON object (never null) with declared properties.

    The object is cast once to a struct of its declared keys (each a VARIANT:
    SQL NULL when the key is absent, a variant null when it is ``null``), so a
    document is walked once per object rather than once per check.
    """

    props: tuple[Prop, ...] = field(default_factory=tuple)

    def struct_type(self) -> str:
        return "struct<" + ", ".join(f"{_quote(p.name)}: variant" for p in self.props) + ">"

    def error(self, v: Column, path: Column) -> Column:
        fields = F.try_variant_get(v, "$", self.struct_type())

        def body(s: Column) -> Column:
            checks = [F.when(s.isNull(), F.concat(F.lit("type: "), path, F.lit(" must be an object")))]
            for p in self.props:
                if p.required:
                    checks.append(
                        F.when(s[p.name].isNull(), F.concat(F.lit("required: "), path, F.lit("." + p.name)))
                    )
            for p in self.props:
                if not isinstance(p.node, Anything):
                    value = s[p.name]
                    # An absent key is judged by the required-key checks above only.
                    checks.append(
                        F.when(value.isNotNull(), p.node.error(value, F.concat(path, F.lit("." + p.name))))
                    )
            return F.coalesce(*checks)

        return _bind(fields, body)

    def faults(self, v: Column, path: str) -> Column:
        fields = F.try_variant_get(v, "$", self.struct_type())

        def body(s: Column) -> Column:
            found = []
            for p in self.props:
                below = f"{path}.{p.name}".removeprefix(".")
                absent = _fault(below, "missing") if p.required else _none()
                inner = _none() if isinstance(p.node, Anything) else p.node.faults(s[p.name], below)
                found.append(F.when(s[p.name].isNull(), absent).otherwise(inner))
            return F.when(s.isNull(), _fault(path, "type")).otherwise(F.concat(_none(), *found))

        return _bind(fields, body)

    def declared(self) -> set[str]:
        return {p.name for p in self.props}


@dataclass(frozen=True)
class Arr(Node):
    """A JSON array (never null) whose elements all satisfy ``items``."""

    items: Node = field(default_factory=Anything)

    def error(self, v: Column, path: Column) -> Column:
        if isinstance(self.items, Anything):
            return F.when(~J.is_array(v), F.concat(F.lit("type: "), path, F.lit(" must be an array")))

        def body(arr: Column) -> Column:
            element_errors = F.transform(
                arr,
                lambda e, i: self.items.error(e, F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))),
            )
            first = F.get(F.filter(element_errors, lambda x: x.isNotNull()), 0)
            return F.coalesce(
                F.when(arr.isNull(), F.concat(F.lit("type: "), path, F.lit(" must be an array"))), first
            )

        return _bind(J.as_array(v), body)


    def faults(self, v: Column, path: str) -> Column:
        def body(arr: Column) -> Column:
            inner = F.array_distinct(F.flatten(F.transform(arr, lambda e: self.items.faults(e, f"{path}[]"))))
            return F.when(arr.isNull(), _fault(path, "type")).otherwise(inner)

        return _bind(J.as_array(v), body)


@dataclass(frozen=True)
class OneOf(Node):
    """A value of any of the named JSON Schema types; an object or array must also satisfy ``inner``."""

    types: tuple[str, ...]
    inner: tuple[Node, ...] = ()

    def error(self, v: Column, path: Column) -> Column:
        number = J.json_type(v).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
        tests = {
            "null": J.is_json_null(v),
            "string": J.is_string(v),
            "boolean": J.json_type(v) == "BOOLEAN",
            "integer": J.as_bigint_if_integer(v).isNotNull(),
            "number": number,
            "object": J.is_object(v),
            "array": J.is_array(v),
        }
        fits = F.lit(False)
        for name in self.types:
            fits = fits | F.coalesce(tests[name], F.lit(False))
        wrong = F.concat(F.lit("type: "), path, F.lit(" must be " + " or ".join(self.types)))
        inner = [F.when(J.is_object(v) if isinstance(n, Obj) else J.is_array(v), n.error(v, path)) for n in self.inner]
        return F.coalesce(F.when(~fits, wrong), *inner)

    def faults(self, v: Column, path: str) -> Column:
        wrong = F.when(OneOf(self.types).error(v, F.lit("")).isNotNull(), _fault(path, "type"))
        inner = [F.when(J.is_object(v) if isinstance(n, Obj) else J.is_array(v), n.faults(v, path)) for n in self.inner]
        return F.coalesce(wrong, *inner, _none())


JSON_TYPES = ("null", "string", "boolean", "integer", "number", "object", "array")


def contract_from_schema(schema: dict) -> Node:
    """A contract from a JSON Schema that uses ``type``, ``properties``, ``required`` and ``items``."""
    named = schema.get("type", JSON_TYPES)
    types = (named,) if isinstance(named, str) else tuple(named)
    unknown = set(types) - set(JSON_TYPES)
    if unknown:
        raise ValueError(f"unknown types in the contract: {sorted(unknown)}")
    required = set(schema.get("required", ()))
    declared = {name: contract_from_schema(s) for name, s in schema.get("properties", {}).items()}
    declared |= {name: Anything() for name in sorted(required - set(declared))}
    inner: list[Node] = []
    if declared and "object" in types:
        inner.append(Obj(tuple(Prop(name, node, name in required) for name, node in declared.items())))
    if "items" in schema and "array" in types:
        inner.append(Arr(contract_from_schema(schema["items"])))
    return Anything() if types == JSON_TYPES and not inner else OneOf(types, tuple(inner))


def with_optional(contract: Node, key: str) -> Node:
    """The same contract, but objects may lack ``key``."""
    if isinstance(contract, Arr):
        return Arr(with_optional(contract.items, key))
    if isinstance(contract, Obj):
        return Obj(tuple(Prop(p.name, with_optional(p.node, key), p.required and p.name != key) for p in contract.props))
    return contract


def with_required(contract: Obj, *keys: str) -> Obj:
    """The same contract, but the document itself must have ``keys``."""
    return Obj(tuple(Prop(p.name, p.node, p.required or p.name in keys) for p in contract.props))


def check(contract: Node, doc: Column) -> Column:
    """First failure of ``doc`` against ``contract`` as text, or NULL when it conforms."""
    return contract.error(doc, F.lit("$"))


def _schema(customer_id: Node) -> Obj:
    return Obj(
        (
            Prop("alert_id", Str(), True),
            Prop("event_type", Str()),
            Prop("customer_id", customer_id, True),
            Prop("customer_portfolio_region", Anything(), True),
            Prop("customer_portfolio_product", Anything(), True),
            Prop("customer_portfolio_channel", Anything(), True),
            Prop("customer_portfolio_country", Str(), True),
            Prop("customer_portfolio_type", Anything(), True),
            Prop("customer_portfolio_class", Anything(), True),
        )
    )


SCHEMA = _schema(Anything())

# One entity of a status document (an element of ``ids``).
STATUS_ENTITY = Obj(
    (
        Prop("channelId", Str(), True),
        Prop("identifier", Str(), True),
        Prop("timestamp", Int()),
        Prop("payload", Obj((Prop("schema", SCHEMA, True),)), True),
    )
)

# The entity of an arrival document (key ``id``); its ``timestamp`` is declared but not checked.
ARRIVAL_ENTITY = Obj(
    (
        Prop("channelId", Str(), True),
        Prop("identifier", Str(), True),
        Prop("timestamp", Anything()),
        Prop("payload", Obj((Prop("schema", SCHEMA, True),)), True),
    )
)

REASON = Obj((Prop("id", Str()), Prop("statusid", Str()), Prop("name", Str())))

STATUS_CONTRACT = Obj(
    (
        Prop("userId", Str()),
        Prop("stateMachineId", Str()),
        Prop("@version", Str(), True),
        Prop("@timestamp", Str(), True),
        Prop("updatedAt", Int(), True),
        Prop("username", Str()),
        Prop("notificationVersion", Str()),
        Prop("state", Obj((Prop("id", Str(), True),)), True),
        Prop("reasons", Arr(REASON)),
        Prop("ids", Arr(STATUS_ENTITY), True),
        Prop("note", Str()),
    )
)

ARRIVAL_CONTRACT = Obj(
    (
        Prop("alert", Anything()),
        Prop("versionTimestamp", Int()),
        Prop("id", ARRIVAL_ENTITY, True),
    )
)

CONTRACTS = {"arrival": ARRIVAL_CONTRACT, "status": STATUS_CONTRACT}
