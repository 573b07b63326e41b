"""Render chat turns as training text with a loss mask, and parse them back, in pure Spark SQL."""

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from brontide.llm.frames import bind

# Prepended to UTF-32 bytes so the decoder does not consume a leading U+FEFF in the text as a BOM.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat format: ``begin``, then each turn's delimited role, text and ``turn_end``.

    Control tokens in a role or text are escaped with a backslash after the first character:
    ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. This prevents turn injection,
    leaves all other text unchanged, and is reversed by removing one backslash.
    """

    begin: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    # Other strings that the tokenizer treats as control tokens.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for token in self._controls():
            if not re.fullmatch(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]", token):
                raise ValueError(
                    f"A control string must look like <this> or [this]: {token!r}"
                )

    def escape(self, text: Column) -> Column:
        """``text`` without control strings; empty for a null."""
        return regexp_replace(
            coalesce(text, lit("")), self._control_starts(""), r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, self._control_starts(r"\\"), "$1")

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) turns as a struct of ``formatted`` and ``loss_spans``.

        Spans cover only the text of ``trained_role`` turns, using zero-based code point offsets.
        """

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.role_start), self.escape(turn["role"]), lit(self.role_end)
            )
            return struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].eqNullSafe(self.trained_role).alias("trained"),
            )

        def assemble(rendered_turns: Column) -> Column:
            end_token = lit(self.turn_end)
            turn_texts = transform(
                rendered_turns,
                lambda turn: concat(turn["head"], turn["body"], end_token),
            )
            formatted = concat(lit(self.begin), array_join(turn_texts, ""))
            return struct(
                formatted.alias("formatted"),
                self._spans(rendered_turns).alias("loss_spans"),
            )

        return bind(transform(turns, render_turn), assemble)

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of (role, text) turns."""
        role_start, role_end, turn_end = map(
            re.escape, (self.role_start, self.role_end, self.turn_end)
        )
        turn_pattern = lit(f"(?s){role_start}(.*?){role_end}(.*?){turn_end}")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def text_under_loss(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by ``loss_spans``."""

        # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
        def extract_span(utf32_bytes: Column, span: Column) -> Column:
            span_bytes = substr(utf32_bytes, 4 * span["start"] + 1, 4 * span["length"])
            return self.unescape(
                decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        def join_spans(utf32_bytes: Column) -> Column:
            return array_join(
                transform(loss_spans, lambda span: extract_span(utf32_bytes, span)), ""
            )

        return bind(encode(make_valid_utf8(formatted), "UTF-32"), join_spans)

    def _spans(self, rendered_turns: Column) -> Column:
        def get_turn_length(turn: Column) -> Column:
            return F.length(turn["head"]) + F.length(turn["body"]) + len(self.turn_end)

        def build_span(turn: Column, end_offset: Column) -> Column:
            length = F.length(turn["body"]).cast("bigint")
            start = len(self.begin) + end_offset - len(self.turn_end) - length
            return when(
                turn["trained"], struct(start.alias("start"), length.alias("length"))
            )

        end_offsets = bind(transform(rendered_turns, get_turn_length), _prefix_sums)
        return array_compact(zip_with(rendered_turns, end_offsets, build_span))

    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.role_start, self.role_end, self.turn_end, *self.reserved

    def _control_starts(self, suffix: str) -> str:
        """Matches the first character of a control string, escaped or not, and ``then``."""
        tail_patterns = (
            rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
            for token in self._controls()
        )
        return rf"([<\[])(?={'|'.join(tail_patterns)}){suffix}"


def _prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so use a Hillis-Steele scan: O(n log n) instead of O(n^2).
    """

    def apply_scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    last_level = floor(log2(greatest(size(numbers), lit(1))))
    return aggregate(sequence(lit(0), last_level), numbers, apply_scan_step)
