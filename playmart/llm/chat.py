"""Chat formatting with round-trip validation, using only built-in Spark functions.

Each turn is rendered, parsed with the template's grammar, and compared with its source. On a mismatch, the turn is
retried at a stricter escape level. This prevents content from injecting or terminating a turn, and leaves text
without conflicts unchanged.

    conversation = { turn }
    turn         = role's opening marker, content, role's closing marker
                 | role marker, content, text marker, content, end marker
    content      = any text without a control string
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.expressions import let, text_or_empty
from playmart.operators.joins import lookup_join
from playmart.session import materialize

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

# Escape levels: no escaping; control strings; control strings and sequences that already look escaped.
_VERBATIM, _CONTROLS, _LOOKALIKES = range(3)


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Opening and closing markers for each known role, and three markers delimiting any other role's name and text.

    A control string inside content is escaped by inserting a backslash after its first character: `<\/s>`.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.controls}
        suffixes = [marker[1:] for marker in self.controls]
        overlap = first_chars & set("".join(suffixes)) or any(
            a.startswith(b) for a, b in permutations(self.controls, 2)
        )
        if overlap or not all(suffixes) or "\\" in "".join(self.controls):
            raise ValueError(
                "control strings have two or more characters, hold no backslash and cannot overlap"
            )
        if self.trained_role not in self.markers:
            raise ValueError(f"the trained role {self.trained_role!r} has no markers")

    @property
    def controls(self) -> list[str]:
        return [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other_role,
        ]

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. The role and text must already be escaped."""
        role_marker, text_marker, end_marker = map(F.lit, self.other_role)
        known_role_cases = [
            F.when(role == name, F.concat(F.lit(opening), text, F.lit(closing)))
            for name, (opening, closing) in self.markers.items()
        ]
        return F.coalesce(
            *known_role_cases,
            F.concat(role_marker, role, text_marker, text, end_marker),
        )

    def escape(self, content: Column, level: Column) -> Column:
        def insert_backslashes(backslash_pattern: str) -> Column:
            patterns = (
                f"{_quote_regex(marker[0])}(?={backslash_pattern}{_quote_regex(marker[1:])})"
                for marker in self.controls
            )
            return F.regexp_replace(content, "|".join(patterns), r"$0\\")

        return (
            F.when(level == _VERBATIM, content)
            .when(level == _CONTROLS, insert_backslashes(""))
            .otherwise(insert_backslashes(r"\\*+"))
        )

    def unescape(self, content: Column) -> Column:
        lookarounds = "|".join(
            rf"(?<={_quote_regex(marker[0])}\\)(?=\\*+{_quote_regex(marker[1:])})"
            for marker in self.controls
        )
        return F.when(
            content.contains("\\"),
            F.regexp_replace(content, rf"\\(?:{lookarounds})", ""),
        ).otherwise(content)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into unescaped (role, text) turns, or return null if it does not match the grammar."""
        control_pattern = "|".join(map(_quote_regex, self.controls))

        def extract_raw_turns(lexed: Column) -> Column:
            def parse_turn_at(_: Column, index: Column) -> Column:
                def matches_markers(*expected: str) -> Column:
                    return F.slice(lexed["signs"], index + 1, len(expected)) == F.array(
                        *map(F.lit, expected)
                    )

                first, second = (
                    F.get(lexed["contents"], index + offset) for offset in (1, 2)
                )
                known_role_cases = [
                    F.when(matches_markers(*pair), _turn_struct(F.lit(name), first))
                    for name, pair in self.markers.items()
                ]
                return F.coalesce(
                    *known_role_cases,
                    F.when(
                        matches_markers(*self.other_role), _turn_struct(first, second)
                    ),
                )

            return F.filter(
                F.transform(lexed["signs"], parse_turn_at),
                lambda turn: turn.isNotNull(),
            )

        def validate_and_unescape(turns: Column) -> Column:
            rendered = F.array_join(
                F.transform(
                    turns, lambda turn: self.render(turn["role"], turn["text"])
                ),
                "",
            )
            unescaped = F.transform(
                turns,
                lambda turn: _turn_struct(
                    self.unescape(turn["role"]), self.unescape(turn["text"])
                ),
            )
            return F.when(rendered == formatted, unescaped)

        markers = F.regexp_extract_all(formatted, F.lit(control_pattern), 0)
        contents = F.split(formatted, control_pattern)
        return let(
            let(
                F.struct(markers.alias("signs"), contents.alias("contents")),
                extract_raw_turns,
            ),
            validate_and_unescape,
        )

    def made_safe(self, source: Column) -> Column:
        """Escape a (role, text) turn at the lowest level that round-trips through `render` and `parse`."""

        def try_escape_level(acc: Column, level: Column) -> Column:
            def validate_round_trip(candidate: Column) -> Column:
                return F.when(
                    let(self.render(candidate["role"], candidate["text"]), self.parse)
                    == F.array(source),
                    candidate,
                )

            candidate = _turn_struct(
                self.escape(source["role"], level), self.escape(source["text"], level)
            )
            return F.coalesce(acc, let(candidate, validate_round_trip))

        null_turn = F.lit(None).cast("struct<role: string, text: string>")
        escaped = F.aggregate(
            F.sequence(F.lit(_VERBATIM), F.lit(_LOOKALIKES)),
            null_turn,
            try_escape_level,
        )
        return F.coalesce(
            escaped, F.raise_error("the chat template cannot carry one of the turns")
        )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _turn_chunk_index(turns_per_part: int) -> Column:
    """Return the part index for a row's `turn`. A null turn gets a null part, which is ordered last."""
    return F.expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into one row per conversation: conv_id, `formatted` and `loss_spans`.

    Spans are end-exclusive code point offsets that cover exactly the trained role's text. If `turns_per_part` is set,
    the output has one row per conversation and `part` instead, so arbitrarily long conversations are distributed
    across tasks. Concatenating the parts in order gives the full formatted text.

    A null role or text is treated as empty. Turns are ordered by number (nulls last), then by role and text, and are
    not deduplicated. Rows with a null conv_id form one conversation. Other columns are ignored, and empty input
    yields empty output.
    """
    source = _turn_struct(text_or_empty("role"), text_or_empty("text"))
    escaped = turns.select(
        "conv_id", "turn", F.inline(F.array(let(source, template.made_safe)))
    )
    keys = ["conv_id"]
    if turns_per_part:
        escaped = escaped.withColumn("part", _turn_chunk_index(turns_per_part))
        keys = ["conv_id", "part"]

    rendered = template.render(F.col("role"), F.col("text"))
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    with_offsets = escaped.withColumn(
        "end",
        F.sum(F.length(rendered)).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    text_end = F.col("end") - len(template.markers[template.trained_role][1])
    span = F.struct((text_end - F.length("text")).alias("start"), text_end.alias("end"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", rendered.alias("rendered")))
    )
    return with_offsets.groupBy(*keys).agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )


def audit_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit the output of `format_conversations`, whole or in parts, using only its text and loss spans.

    Returns one row per conv_id with n_turns; turns_sha256, over each turn's newline-terminated role and text;
    loss_chars and loss_sha256, over the unescaped text in the loss spans; and formatted_chars.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    def extract_span_text(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return let(F.col("formatted").substr(start, length), template.unescape)

    def concat_parts(col_name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("order", col_name)))[col_name], ""
        )

    part = F.col("part") if "part" in formatted.columns else F.lit(0)
    parts = formatted.withColumn("turns", template.parse(F.col("formatted"))).select(
        "conv_id",
        F.struct(part.isNull(), part).alias("order"),
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("lines"),
        F.array_join(F.transform("loss_spans", extract_span_text), "").alias("trained"),
        F.length("formatted").alias("chars"),
    )
    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sha2(concat_parts("lines"), 256).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sha2(concat_parts("trained"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def format_and_audit(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 256
) -> DataFrame:
    """Format and audit all conversations, splitting those with more than `turns_per_part` turns into parts.

    A conversation's parts are only combined in the final step, because its digests cannot be computed per part.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    long_conv_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return audit_formatted_conversations(
            format_conversations(turns, template), template
        )
    short_formatted = format_conversations(
        lookup_join(turns, long_conv_ids, ["conv_id"], "anti"), template
    )
    long_formatted = format_conversations(
        lookup_join(turns, long_conv_ids, ["conv_id"], "semi"), template, turns_per_part
    )
    return audit_formatted_conversations(short_formatted, template).union(
        audit_formatted_conversations(long_formatted, template)
    )
