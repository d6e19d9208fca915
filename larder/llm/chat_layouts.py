"""Normalize JSON records from different chat and instruction dataset layouts to one turn schema.

A record's schema fingerprint is the hash of its sorted nested field paths, such as
`messages[].role`. A layout declares its required paths and how they map to turns. It matches when
the fingerprint of the required paths present in the record equals its own; extra fields are
ignored. Each record is parsed once into a VARIANT and processed with built-in functions only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.expressions import let, null_to_empty

# Minimum object nesting depth covered by a schema fingerprint.
FINGERPRINT_DEPTH = 3


@dataclass(frozen=True)
class Turn:
    """One turn with a fixed role. A non-empty `supplement` field is appended after a blank line.

    An `optional` turn is omitted if its text is missing or empty.
    """

    role: str
    text: str
    supplement: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        return [] if self.optional else [self.text]

    def read(self, record: Column) -> Column:
        text = _get_string_field(record, self.text)
        if self.supplement:
            text = F.concat_ws(
                "\n\n",
                text,
                F.nullif(_get_string_field(record, self.supplement), F.lit("")),
            )
        turns = F.array(_turn_struct(F.lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """One turn per array element, with `role_names` mapping role aliases to canonical roles.

    If the `text` path traverses an array, as in `content[].text`, the parts are concatenated. If
    that field holds a plain string instead of an array, the string is used unchanged.
    """

    array: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"]

    def read(self, record: Column) -> Column:
        elements = F.try_variant_get(record, f"$.{self.array}", "array<variant>")
        return F.transform(
            elements, lambda x: _turn_struct(self._role(x), self._text(x))
        )

    def _role(self, element: Column) -> Column:
        raw_role = role = _get_string_field(element, self.role)
        for alias, canonical in self.role_names.items():
            role = F.when(raw_role == alias, canonical).otherwise(role)
        return role

    def _text(self, element: Column) -> Column:
        array_path, array_separator, nested_path = self.text.partition("[].")
        if not array_separator:
            return _get_string_field(element, self.text)
        parts = F.try_variant_get(element, f"$.{array_path}", "array<variant>")
        joined = F.array_join(
            F.transform(parts, lambda part: _get_string_field(part, nested_path)), ""
        )
        return F.coalesce(joined, _get_string_field(element, array_path))


@dataclass(frozen=True)
class Layout:
    """A named mapping from a record to an ordered list of turns."""

    name: str
    parts: Sequence[Turn | TurnList]

    def paths(self) -> list[str]:
        return sorted({path for part in self.parts for path in part.paths()})


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

STANDARD_LAYOUTS = (
    Layout(
        "message_parts", (_SYSTEM_TURN, TurnList("messages", "role", "content[].text"))
    ),
    Layout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    Layout(
        "conversations",
        (_SYSTEM_TURN, TurnList("conversations", "from", "value", _ROLE_ALIASES)),
    ),
    Layout(
        "instruction_output",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ),
    ),
    Layout(
        "instruction_response",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ),
    ),
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    Layout(
        "question_answer",
        (_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")),
    ),
)


def normalize_conversations(
    records: DataFrame, layouts: Sequence[Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Parse (conv_id, record) rows into (conv_id, schema_fingerprint, field_paths, layout, turns).

    `turns` is an array of (role, text), with null or missing values replaced by empty strings. The
    first matching layout is used. Records that are null, are invalid JSON or match no layout are
    kept with null `layout` and `turns`; use `count_records_by_schema` to find unmapped schemas.
    """
    depth = max(
        [
            FINGERPRINT_DEPTH,
            *(p.count(".") + 1 for layout in layouts for p in layout.paths()),
        ]
    )
    record = F.col("record")
    paths = F.col("field_paths")
    layout_name = F.lit(None).cast("string")
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in reversed(layouts):
        required = F.lit(layout.paths())
        is_match = _schema_fingerprint(
            F.array_intersect(required, paths)
        ) == _schema_fingerprint(required)
        layout_name = F.when(is_match, layout.name).otherwise(layout_name)
        layout_turns = F.concat(*(part.read(record) for part in layout.parts))
        turns = F.when(F.col("layout") == layout.name, layout_turns).otherwise(turns)
    return (
        records.select("conv_id", F.try_parse_json("record").alias("record"))
        .withColumn("field_paths", F.sort_array(_field_paths(record, depth)))
        .withColumns(
            {"schema_fingerprint": _schema_fingerprint(paths), "layout": layout_name}
        )
        .select(
            "conv_id",
            "schema_fingerprint",
            "field_paths",
            "layout",
            turns.alias("turns"),
        )
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into one (conv_id, turns) row per conversation.

    Turns are sorted by turn number (nulls first), then by role and text. Null roles and texts
    become empty strings, and duplicate rows are kept as separate turns. Each row with a null
    `conv_id` becomes a single-turn conversation.
    """
    turn = F.struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    keyed_df = df.filter(F.isnotnull("conv_id"))
    grouped_df = keyed_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    null_key_df = df.filter(F.isnull("conv_id")).select(
        "conv_id", F.array(turn).alias("turns")
    )
    unnumbered_turns = F.transform("turns", lambda t: t.dropFields("turn"))
    return grouped_df.unionByName(null_key_df).withColumn("turns", unnumbered_turns)


def count_records_by_schema(conversations: DataFrame) -> DataFrame:
    """Count records per schema and matched layout in the output of `normalize_conversations`."""
    by_schema = conversations.groupBy("schema_fingerprint", "field_paths", "layout")
    return by_schema.agg(F.count("*").alias("records"))


def _schema_fingerprint(sorted_paths: Column) -> Column:
    return F.xxhash64(sorted_paths)


def _field_paths(value: Column, depth: int) -> Column:
    """Return the distinct field paths up to `depth` levels, or an empty array for a non-object."""

    def get_entry_paths(entry: Column) -> Column:
        name, child = entry["key"], entry["value"]

        def get_nested_paths(elements: Column) -> Column:
            prefix = F.concat(name, F.when(elements.isNull(), ".").otherwise("[]."))
            children = F.coalesce(elements, F.array(child))
            child_paths = F.flatten(
                F.transform(children, lambda x: _field_paths(x, depth - 1))
            )
            return F.transform(
                F.array_distinct(child_paths), lambda path: F.concat(prefix, path)
            )

        return F.array_prepend(
            let(child.try_cast("array<variant>"), get_nested_paths), name
        )

    fields = value.try_cast("map<string,variant>")
    paths = (
        F.flatten(F.transform(F.map_entries(fields), get_entry_paths))
        if depth > 1
        else None
    )
    return F.coalesce(F.map_keys(fields) if paths is None else paths, F.array())


def _get_string_field(value: Column, path: str) -> Column:
    return null_to_empty(F.try_variant_get(value, f"$.{path}", "string"))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
