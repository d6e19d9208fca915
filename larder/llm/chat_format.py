"""Format conversations as training text with a loss mask, using a lossless, parseable format."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.chat_layouts import STANDARD_LAYOUTS, Layout, normalize_conversations
from larder.llm.expressions import let

_ESCAPE = "\\"
# Process long arrays in blocks to avoid quadratic cost when computing offsets.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. This is reversible and prevents content from being parsed as a turn.
    """

    turn_start: str
    role_end: str
    turn_end: str

    def __post_init__(self) -> None:
        markers = astuple(self)
        if min(map(len, markers)) < 2 or _ESCAPE in "".join(markers):
            raise ValueError("a marker needs two characters and may hold no backslash")
        if {marker[0] for marker in markers} & set(
            "".join(marker[1:] for marker in markers)
        ):
            raise ValueError(
                "the first character of a marker may not occur inside any marker"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("no marker may begin with another")

    def escape(self, text: Column) -> Column:
        escaped = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for marker in astuple(self):
            escaped = F.replace(
                escaped, F.lit(marker), F.lit(marker[0] + _ESCAPE + marker[1:])
            )
        return escaped

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, rf"(?s){re.escape(_ESCAPE)}(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""

        def parse_turn(chunk: Column) -> Column:
            content = F.substring_index(chunk, self.turn_start, -1)
            return F.struct(
                self.unescape(F.substring_index(content, self.role_end, 1)).alias(
                    "role"
                ),
                self.unescape(F.substring_index(content, self.role_end, -1)).alias(
                    "text"
                ),
            )

        chunks = F.split(formatted, rf"\Q{self.turn_end}\E")
        return F.transform(F.array_remove(chunks, ""), parse_turn)


INSTRUCTION_TEMPLATE = ChatTemplate("[INST]", "[/INST]", "</s>")
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def format_chats(
    records: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    layouts: Sequence[Layout] = STANDARD_LAYOUTS,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each (conv_id, record) row as training text, without a shuffle.

    Returns (conv_id, schema_fingerprint, layout, formatted, loss_spans). `record` is JSON in any of
    the `layouts`; see `normalize_conversations` and `format_turns`. `formatted` and `loss_spans`
    are null for records that match no layout.
    """
    keep_cols = ("conv_id", "schema_fingerprint", "layout")
    return format_turns(
        normalize_conversations(records, layouts), template, loss_roles, keep_cols
    )


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    keep_cols: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Render each row's `turns` and return `keep_cols`, `formatted` and `loss_spans`.

    The spans define the loss mask: the (start, end) offsets of the escaped text of each turn whose
    role is in `loss_roles`. Offsets are zero-based, end-exclusive and measured in code points.
    """

    def render_turn(turn: Column) -> Column:
        role = template.escape(turn.role)
        return F.struct(
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias(
                "head"
            ),
            template.escape(turn.text).alias("body"),
            turn.role.isin(list(loss_roles)).alias("is_trained"),
        )

    def get_loss_span(turn: Column, end_offset: Column) -> Column:
        end = end_offset - len(template.turn_end)
        bounds = F.struct((end - F.length(turn.body)).alias("start"), end.alias("end"))
        return F.when(turn.is_trained, bounds)

    end_offsets = _cumulative_sums(F.transform("texts", lambda text: F.length(text)))
    end_marker = F.lit(template.turn_end)
    return (
        conversations.select(F.struct(*keep_cols), F.transform("turns", render_turn))
        .toDF("kept", "turns")
        .withColumn(
            "texts",
            F.transform("turns", lambda t: F.concat(t.head, t.body, end_marker)),
        )
        .withColumn("formatted", F.array_join("texts", ""))
        .withColumn(
            "loss_spans",
            F.array_compact(F.zip_with("turns", end_offsets, get_loss_span)),
        )
        .select("kept.*", "formatted", "loss_spans")
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span. `loss_spans` must be in ascending order."""

    def extract_block_texts(spans: Column) -> Column:
        block_start = spans[0].start
        block_end = F.element_at(spans, -1).end

        def slice_span(text: Column, span: Column) -> Column:
            return text.substr(span.start - block_start + 1, span.end - span.start)

        return let(
            formatted.substr(block_start + 1, block_end - block_start),
            lambda text: F.transform(
                spans, lambda s: ChatTemplate.unescape(slice_span(text, s))
            ),
        )

    return F.flatten(F.transform(_split_into_blocks(loss_spans), extract_block_texts))


def _split_into_blocks(array: Column) -> Column:
    def slice_blocks(values: Column) -> Column:
        starts = F.transform(
            values, lambda _, index: F.when(index % _BLOCK_SIZE == 0, index + 1)
        )
        return F.transform(
            F.array_compact(starts), lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    return let(array, slice_blocks)


def _cumulative_sums(numbers: Column) -> Column:
    def last_or_zero(totals: Column) -> Column:
        return F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0))

    empty = F.array().cast("array<int>")

    def add_block(totals: Column, block: Column) -> Column:
        block_sums = F.aggregate(
            block, empty, lambda acc, x: F.array_append(acc, last_or_zero(acc) + x)
        )
        return F.concat(
            totals, F.transform(block_sums, lambda total: total + last_or_zero(totals))
        )

    return F.aggregate(_split_into_blocks(numbers), empty, add_block)
