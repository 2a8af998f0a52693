"""Format conversations for training using only built-in DataFrame functions.

A template defines a finite-state machine over roles and the format of each role's turn.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ESCAPE = "\\"
_INVALID_STATE = -1


class Role(NamedTuple):
    """The header that starts a role's turn, and whether its text counts toward the training loss."""

    header: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format and the state machine that validates its role order.

    ``transitions`` maps a state and the next role to a new state; its first key is the initial state. A conversation
    may end in any of the ``final_states``. Every header starts with ``opener`` and every turn ends with ``closer``.
    In message text, the backslash and these two control strings are escaped as ``\\0``, ``\\1`` and ``\\2``.
    An undeclared role is written between two openers.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    opener: str
    closer: str
    separator: str = "\n"
    closer_in_loss: bool = False

    def __post_init__(self):
        headers = [role.header for role in self.roles.values()]
        edges = [
            edge for targets in self.transitions.values() for edge in targets.items()
        ]
        if any(
            role not in self.roles or state not in self.transitions
            for role, state in edges
        ):
            raise ValueError("a transition names an undeclared role or state")
        if any(
            not re.fullmatch(r"[^\\0-2][^\\]*", marker)
            for marker in (self.opener, self.closer)
        ):
            raise ValueError(
                "a control string may not be empty, hold a backslash or start like an escape code"
            )
        if any(
            self.closer.startswith(self.closer[offset:])
            for offset in range(1, len(self.closer))
        ):
            raise ValueError("the closer may not overlap itself")
        if any(
            not header.startswith(self.opener) or self.closer in header
            for header in headers
        ):
            raise ValueError(
                "every header must start with the opener and may not hold the closer"
            )
        if any(
            sum(other.startswith(header) for other in [*headers, self._stray]) > 1
            for header in headers
        ):
            raise ValueError("no header may be the start of another")

    @property
    def _codes(self) -> list[tuple[str, str]]:
        return [
            (literal, f"{_ESCAPE}{code}")
            for code, literal in enumerate((_ESCAPE, self.opener, self.closer))
        ]

    @property
    def _stray(self) -> str:
        return f"{self.opener}{_ESCAPE}("

    @property
    def _stray_end(self) -> str:
        return f"{_ESCAPE}){self.opener}"

    def escape(self, text: Column) -> Column:
        """Replace backslashes and control strings in ``text`` with escape sequences."""
        for literal, code in self._codes:
            text = F.replace(text, F.lit(literal), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        for literal, code in reversed(self._codes):
            text = F.replace(text, F.lit(code), F.lit(literal))
        return text

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state id. A disallowed transition leads to the invalid state, which is permanent."""
        state_ids = {name: state_id for state_id, name in enumerate(self.transitions)}
        cases = [
            F.when((state == state_ids[source]) & (role == name), state_ids[target])
            for source, targets in self.transitions.items()
            for name, target in targets.items()
        ]
        return F.coalesce(*cases, F.lit(_INVALID_STATE))

    def segments(self, turn: Column) -> Column:
        """Return a turn's header, escaped text and terminator, each with its loss flag."""
        cases = [
            F.when(turn.role == name, role.header) for name, role in self.roles.items()
        ]
        header = F.coalesce(
            *cases,
            F.concat(
                F.lit(self._stray), self.escape(turn.role), F.lit(self._stray_end)
            ),
        )
        loss = turn.role.isin([name for name, role in self.roles.items() if role.loss])
        parts = (
            (header, F.lit(False)),
            (self.escape(turn.text), loss),
            (F.lit(self.closer + self.separator), loss & F.lit(self.closer_in_loss)),
        )
        return F.array(
            *(F.struct(text.alias("text"), flag.alias("loss")) for text, flag in parts)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a ``formatted`` string into the ``role`` and original ``text`` of each turn."""

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(turn: Column) -> Column:
            cases = [
                F.when(
                    turn.startswith(role.header),
                    build_turn(
                        F.lit(name), F.substr(turn, F.lit(len(role.header) + 1))
                    ),
                )
                for name, role in self.roles.items()
            ]
            undeclared = F.split(
                F.substr(turn, F.lit(len(self._stray) + 1)),
                re.escape(self._stray_end),
                2,
            )
            return F.coalesce(
                *cases,
                build_turn(self.unescape(F.get(undeclared, 0)), F.get(undeclared, 1)),
            )

        turns = F.split(formatted, re.escape(self.closer + self.separator))
        return F.transform(F.array_remove(turns, ""), parse_turn)


DEFAULT_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("### System: "),
        "user": Role("### User: "),
        "assistant": Role("### Assistant: ", loss=True),
        "tool": Role("### Tool: "),
    },
    transitions={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
    opener="###",
    closer="</turn>",
)


def format_chats(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, part_turns: int = 256
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to ``segments`` of ``text`` with a ``loss`` flag.

    Each conversation produces one row per ``part``, a range of ``part_turns`` turn numbers, so long conversations are
    distributed across tasks. Each part's exit state is computed for every possible entry state, and composing these
    mappings gives its actual entry state. ``state`` is the state after the part, or null after an invalid transition;
    ``bad_turn`` is the first invalid turn; ``is_final`` indicates whether the conversation may end here.

    No turns are dropped, even in invalid conversations. Null roles and texts become empty strings, and text is never
    truncated. Null turn numbers sort first, ties are broken by role and text, and duplicate rows are separate turns.
    Null ids are grouped into one conversation. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    part_key = F.struct(
        "conv_id", F.floor(F.col("turn") / part_turns).alias("part")
    ).alias("place")
    grouped = turns.select(
        part_key, F.col("turn").cast("bigint").alias("turn"), role, text
    ).groupBy("place")

    def collect_sorted(*columns: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*columns))).alias("turns")

    entry_states = _compute_entry_states(
        grouped.agg(collect_sorted("turn", "role")), template, section_parts=part_turns
    )
    parts = grouped.agg(collect_sorted("turn", "role", "text")).join(
        entry_states, "place"
    )
    parts = parts.withColumn(
        "run", _run_state_machine(template, F.col("entry"), F.col("turns"))
    )
    state = F.get(F.lit(list(template.transitions)), F.col("run.state"))
    return parts.select(
        "place.*",
        F.flatten(F.transform("turns", template.segments)).alias("segments"),
        state.alias("state"),
        "run.bad_turn",
        F.coalesce(state.isin(*template.final_states), F.lit(False)).alias("is_final"),
    )


def _run_state_machine(
    template: ChatTemplate, entry_state: Column, turns: Column
) -> Column:
    """Return the ``state`` after ``turns`` and the ``bad_turn`` that first made it invalid, if any."""

    def build_result(state: Column, bad_turn: Column) -> Column:
        return F.struct(state.alias("state"), bad_turn.cast("bigint").alias("bad_turn"))

    def apply_turn(acc: Column, turn: Column) -> Column:
        state = template.step(acc.state, turn.role)
        return F.when(acc.state == _INVALID_STATE, acc).otherwise(
            build_result(state, F.when(state == _INVALID_STATE, turn.turn))
        )

    return F.aggregate(turns, build_result(entry_state, F.lit(None)), apply_turn)


def _compute_entry_states(
    parts: DataFrame, template: ChatTemplate, section_parts: int
) -> DataFrame:
    """Compute each part's entry state with a prefix scan. Parts are grouped into sections to keep each scan short."""
    states = F.sequence(F.lit(0), F.lit(len(template.transitions) - 1))
    section_key = F.struct(
        "place.conv_id", F.floor(F.col("place.part") / section_parts).alias("number")
    ).alias("section")
    exit_states = F.transform(
        states, lambda state: _run_state_machine(template, state, F.col("turns")).state
    ).alias("exits")
    sections = parts.groupBy(section_key).agg(
        F.sort_array(F.collect_list(F.struct("place", exit_states))).alias("parts")
    )

    def apply_mappings(state: Column, mappings: Column) -> Column:
        return F.aggregate(
            mappings,
            state,
            lambda acc, mapping: F.coalesce(F.get(mapping, acc), F.lit(_INVALID_STATE)),
        )

    preceding_window = (
        Window.partitionBy("section.conv_id")
        .orderBy("section.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sections = sections.withColumn(
        "exits",
        F.transform(states, lambda state: apply_mappings(state, F.col("parts.exits"))),
    )
    sections = sections.withColumn(
        "reports", F.collect_list("exits").over(preceding_window)
    )
    sections = sections.withColumn("entry", apply_mappings(F.lit(0), F.col("reports")))

    def compute_part_entry(part: Column, index: Column) -> Column:
        entry_state = apply_mappings(F.col("entry"), F.slice("parts.exits", 1, index))
        return F.struct(part.place.alias("place"), entry_state.alias("entry"))

    return sections.select(F.inline(F.transform("parts", compute_part_entry)))
