"""Declarative chat templates: a finite-state machine over roles, where each state defines how a turn is rendered."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote

START = "start"
# Placeholder segments for the turn's text and role.
TEXT = "{text}"
ROLE = "{role}"


class Segment(NamedTuple):
    """A span of formatted text, and whether it is included in the training loss."""

    text: str
    loss: bool = False


@dataclass(frozen=True)
class State:
    """The state entered by a turn of ``role``: its segments, its allowed next states, and whether it is final.

    The state with ``role=None`` is the fallback for roles that no other state handles.
    """

    role: str | None
    segments: Sequence[Segment]
    followers: Sequence[str] = ()
    is_final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format defined by named states, allowed initial states, and control strings reserved for the template.

    A control string inside a turn's text is escaped by inserting ``escape`` after its first character. A string that
    already looks escaped gets one more. Nothing else changes, so removing one ``escape`` from each restores the text.
    """

    states: Mapping[str, State]
    openers: Sequence[str]
    control_strings: Sequence[str]
    escape: str = "\\"

    def __post_init__(self) -> None:
        referenced_states = {
            *self.openers,
            *(name for state in self.states.values() for name in state.followers),
        }
        if START in self.states or not referenced_states <= self.states.keys():
            raise ValueError(
                f"every opener and follower must be a state, and none may be called {START!r}"
            )
        if not any(
            state.role is None and ROLE in dict(state.segments)
            for state in self.states.values()
        ):
            raise ValueError("one state must take unknown roles, and write them")
        self._check_escapes()
        for name, state in self.states.items():
            self._check_segments(name, [segment.text for segment in state.segments])

    def advance(self, state: str, role: str) -> tuple[str, bool]:
        """Return the next state and whether the transition is valid. An invalid turn enters its role's first state."""
        for name in self.openers if state == START else self.states[state].followers:
            if self.states[name].role == role:
                return name, True
        return self._first_states.get(role) or self._first_states[None], False

    def emit(self, state: str, role: str, text: str) -> list[Segment]:
        """Render a turn as segments, given the state it has entered."""
        escaped = self._to_escape.sub(lambda match: match[0] + self.escape, text)
        values = {TEXT: escaped, ROLE: quote(role, safe="")}
        return [
            Segment(values.get(content, content), loss)
            for content, loss in self.states[state].segments
        ]

    def unescape(self, text: str) -> str:
        """Reverse the escaping that ``emit`` applies to a turn's text."""
        return self._to_unescape.sub(lambda match: match[0][0], text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in formatted text, using only the template's markers."""
        position = 0
        while position < len(formatted):
            matches = (
                (role, pattern.match(formatted, position))
                for role, pattern in self._turn_patterns
            )
            role, turn = next((match for match in matches if match[1]), (None, None))
            if turn is None:
                raise ValueError(
                    f"no turn of this template starts at character {position}"
                )
            yield unquote(turn["role"]) if role is None else role, self.unescape(
                turn["text"]
            )
            position = turn.end()

    @cached_property
    def _first_states(self) -> dict[str | None, str]:
        return {state.role: name for name, state in reversed(self.states.items())}

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return self._before_controls("")

    @cached_property
    def _to_unescape(self) -> re.Pattern:
        return self._before_controls(self.escape)

    def _before_controls(self, consumed_escape: str) -> re.Pattern:
        escapes = f"{re.escape(self.escape)}*"
        patterns = (
            f"{re.escape(text[0] + consumed_escape)}(?={escapes}{re.escape(text[1:])})"
            for text in self.control_strings
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _turn_patterns(self) -> list[tuple[str | None, re.Pattern]]:
        """Each state's role and regex, most specific first."""

        def compile_pattern(state: State) -> re.Pattern:
            role_pattern = (
                r"(?P<role>[\w.~%-]*)"
                if state.role is None
                else re.escape(quote(state.role, safe=""))
            )
            placeholders = {TEXT: "(?P<text>.*?)", ROLE: role_pattern}
            return re.compile(
                "".join(
                    placeholders.get(text, re.escape(text))
                    for text, _ in state.segments
                ),
                re.DOTALL,
            )

        patterns = [
            (state.role, compile_pattern(state)) for state in self.states.values()
        ]
        return sorted(
            patterns, key=lambda entry: (entry[0] is None, -len(entry[1].pattern))
        )

    def _check_escapes(self) -> None:
        first_chars = {text[:1] for text in self.control_strings}
        suffixes = [text[1:] for text in self.control_strings]
        if len(self.escape) != 1 or self.escape in "".join(self.control_strings):
            raise ValueError(
                "the escape must be one character that no control string has"
            )
        if not suffixes or not all(suffixes) or first_chars & set("".join(suffixes)):
            raise ValueError(
                "control strings need two characters or more, and none may start inside another"
            )

    def _check_segments(self, name: str, texts: list[str]) -> None:
        if texts.count(TEXT) != 1 or texts.count(ROLE) > 1:
            raise ValueError(
                f"state {name!r} must write the turn's text once, and its role at most once"
            )
        before = "".join(texts[: texts.index(TEXT)])
        after = "".join(texts[texts.index(TEXT) + 1 :])
        control_prefixes = tuple(
            text[:length]
            for text in self.control_strings
            for length in range(1, len(text))
        )
        if before.endswith(control_prefixes) or not after.startswith(
            tuple(self.control_strings)
        ):
            raise ValueError(
                f"state {name!r} must end the text with a control string, and not begin one before it"
            )


def chatml(learn_to_stop: bool = True) -> ChatTemplate:
    """Build the ChatML template: an optional system turn, then alternating user and assistant turns.

    Tool results may appear between assistant turns. Assistant text is included in the loss, and with
    ``learn_to_stop`` so is its end-of-turn marker.
    """
    start_marker = "<|im_start|>"
    end_marker = "<|im_end|>"

    def build_segments(loss: bool = False) -> list[Segment]:
        body = [Segment(TEXT, loss), Segment(end_marker, loss and learn_to_stop)]
        return [
            Segment(start_marker),
            Segment(ROLE),
            Segment("\n"),
            *body,
            Segment("\n"),
        ]

    states = {
        "system": State("system", build_segments(), ["user"]),
        "user": State("user", build_segments(), ["assistant"]),
        "assistant": State(
            "assistant", build_segments(loss=True), ["user", "tool"], is_final=True
        ),
        "tool": State("tool", build_segments(), ["assistant", "tool"]),
        "unknown": State(None, build_segments(), ["user", "assistant"]),
    }
    return ChatTemplate(
        states, openers=["system", "user"], control_strings=[start_marker, end_marker]
    )
