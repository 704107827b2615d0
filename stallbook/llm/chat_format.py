"""Format conversations as training text: validate the turn order and render segments with loss flags.

A typical conversation is a single *part*, formatted in one pass of the template's state machine. A longer one is
sorted across the cluster and split into parts. Each part is reduced to a transition table from entry state to exit
state; chaining these tables resolves the entry state of every part, so all parts can be formatted in parallel.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from stallbook.llm.buffers import map_records
from stallbook.llm.chat_template import START, ChatTemplate, Segment
from stallbook.llm.joins import broadcast_if_small
from stallbook.llm.numbering import rank_rows
from stallbook.operators.joins import attach
from stallbook.session import force_skew_join_optimization
from stallbook.sources.scratch import materialize

_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text_hash"]
_PART_POSITION_COLUMNS = ["first_turn", "is_last"]
_FORMATTED_SCHEMA = """
    first_turn long, is_last boolean, n_turns long, segments array<struct<text:string,loss:boolean>>,
    violations array<struct<position:long,problem:string>>"""
_DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_violations long"""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format conversations into one row per part: conv_id, first_turn, is_last, n_turns, segments and violations.

    ``segments`` alternate between text included in the loss and masked text. ``violations`` lists the 0-based position
    of each out-of-order turn, and of an ending in a non-final state. Out-of-order turns are still formatted.
    A part has at most ``part_turns`` turns, and ``part_bytes`` of text unless it is one turn; turns are never split.

    A null role or text is treated as empty. Unnumbered turns sort last, and rows with a null id form one conversation.
    Duplicate rows are kept; ties on turn number are broken by role and then by text hash. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    force_skew_join_optimization(turns.sparkSession)
    df = turns.select(
        col(id_col).alias("conv_id"),
        col(turn_col).isNull().alias("is_unnumbered"),
        col(turn_col).alias("turn"),
        coalesce(col(role_col).cast("string"), lit("")).alias("role"),
        coalesce(col(text_col).cast("string"), lit("")).alias("text"),
    ).withColumn("text_hash", xxhash64("text"))
    long_convs = broadcast_if_small(
        _find_long_conversations(df, part_turns, part_bytes)
    )

    sorted_turns = sort_array(collect_list(struct(*_SORT_COLUMNS, "text")))
    single_part_cols = {"first_turn": lit(0).cast("long"), "is_last": lit(True)}
    short_convs = (
        attach(df, long_convs, ["conv_id"], "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )
    # Literal position columns let Spark prune these rows when a query only needs the parts of long conversations.
    formatted = _format_parts(
        short_convs.withColumns(single_part_cols | {"state": lit(START)}), template
    ).withColumns(single_part_cols)
    if long_convs.isEmpty():
        return formatted
    return formatted.unionByName(
        _format_parts(
            _split_into_parts(attach(df, long_convs, ["conv_id"]), template), template
        )
    )


def validate_conversations(parts: DataFrame) -> DataFrame:
    """Return one row per conversation: conv_id, n_turns, valid, and the position and problem of its first violation."""
    first_violation = F.min(get("violations", 0))
    totals = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), first_violation.alias("first")
    )
    return totals.select(
        "conv_id", "n_turns", col("first").isNull().alias("valid"), "first.*"
    )


def compute_round_trip_digests(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute digests of the formatted conversations for comparison with digests of the source.

    Returns one row per conversation. ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline per turn)
    come from parsing the formatted text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the
    loss. ``formatted_chars`` and ``n_violations`` follow. A digest must be computed sequentially, so the parts of a long
    conversation are streamed through a single task; other conversations are not shuffled.
    """
    is_single_part = expr("first_turn = 0 and is_last")
    sorted_parts = (
        parts.filter(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    single_part_digests, multi_part_digests = (
        map_records(
            df,
            partial(_ConversationDigester, template),
            f"{_id_field(parts)}, {_DIGEST_SCHEMA}",
        )
        for df in (parts.filter(is_single_part), sorted_parts)
    )
    return single_part_digests.union(multi_part_digests)


def _find_long_conversations(
    df: DataFrame, part_turns: int, part_bytes: int
) -> DataFrame:
    """Return the conversations that must be split, with the number of turns per part."""
    text_bytes = octet_length("text")
    sizes = df.groupBy("conv_id").agg(
        count("*").alias("n"),
        F.sum(text_bytes).alias("bytes"),
        F.max(text_bytes).alias("most"),
    )
    return materialize(
        sizes.filter(
            f"n > {part_turns} or (n > 1 and bytes > {part_bytes})"
        ).selectExpr(
            "conv_id",
            f"greatest(1, least({part_turns}, {part_bytes} div greatest(most, 1))) as turns_per_part",
        )
    )


def _split_into_parts(df: DataFrame, template: ChatTemplate) -> DataFrame:
    ranked = rank_rows(df, "conv_id", _SORT_COLUMNS).withColumn(
        "first_turn", expr("position - position % turns_per_part")
    )

    def group_into_parts(*columns: str) -> DataFrame:
        return ranked.groupBy("conv_id", "first_turn").agg(
            expr("bool_or(position = size - 1) as is_last"),
            sort_array(collect_list(struct("position", *columns))).alias("turns"),
        )

    key_schema = f"{_id_field(df)}, first_turn long"
    transitions = map_records(
        group_into_parts("role"),
        lambda: partial(_compute_exit_states, template),
        f"{key_schema}, exits array<string>",
    )
    sorted_transitions = transitions.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    entry_states = map_records(
        sorted_transitions,
        partial(_EntryStateResolver, template),
        f"{key_schema}, state string",
    )
    return attach(
        group_into_parts("role", "text"), entry_states, ["conv_id", "first_turn"]
    )


def _compute_exit_states(template: ChatTemplate, part: dict) -> Iterator[dict]:
    """Compute a part's exit state for every possible entry state, including ``START``."""
    exit_states = [START, *template.states]
    for turn in part["turns"]:
        next_states = {
            state: template.advance(state, turn["role"])[0]
            for state in set(exit_states)
        }
        exit_states = [next_states[state] for state in exit_states]
    yield part | {"exits": exit_states}


class _EntryStateResolver:
    """Resolves each part's entry state by chaining the ``exits`` of consecutive parts."""

    def __init__(self, template: ChatTemplate):
        self._entries = [START, *template.states]
        self._state = START

    def __call__(self, part: dict) -> Iterator[dict]:
        state = self._state if part["first_turn"] else START
        self._state = part["exits"][self._entries.index(state)]
        yield part | {"state": state}


def _format_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    inputs = parts.selectExpr(
        "conv_id",
        *_PART_POSITION_COLUMNS,
        "state",
        "turns.role as roles",
        "turns.text as texts",
    )
    return map_records(
        inputs,
        lambda: partial(_format_part, template),
        f"{_id_field(parts)}, {_FORMATTED_SCHEMA}",
    )


def _format_part(template: ChatTemplate, part: dict) -> Iterator[dict]:
    state, emitted, violations = part["state"], [], []
    for position, (role, text) in enumerate(
        zip(part["roles"], part["texts"]), part["first_turn"]
    ):
        next_state, is_valid = template.advance(state, role)
        if not is_valid:
            violations.append((position, f"{next_state} after {state}"))
        state = next_state
        emitted += (
            segment for segment in template.emit(state, role, text) if segment.text
        )
    if part["is_last"] and not template.states[state].is_final:
        violations.append(
            (part["first_turn"] + len(part["roles"]), f"end after {state}")
        )
    runs = groupby(emitted, key=lambda segment: segment.loss)
    segments = [
        Segment("".join(segment.text for segment in run), loss) for loss, run in runs
    ]
    yield part | {
        "n_turns": len(part["roles"]),
        "segments": segments,
        "violations": violations,
    }


class _ConversationDigester:
    """Hashes consecutive parts incrementally and emits one record per conversation after its last part."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._start_over()

    def __call__(self, part: dict) -> Iterator[dict]:
        formatted = "".join(segment["text"] for segment in part["segments"])
        for role, text in self._template.parse(formatted):
            self._turns.update(f"{role}\n{text}\n".encode())
            self._counts["n_turns"] += 1
        loss_text = "".join(
            self._template.unescape(segment["text"])
            for segment in part["segments"]
            if segment["loss"]
        )
        self._loss.update(loss_text.encode())
        self._counts["loss_chars"] += len(loss_text)
        self._counts["formatted_chars"] += len(formatted)
        self._counts["n_violations"] += len(part["violations"])
        if part["is_last"]:
            digests = {
                "turns_sha256": self._turns.hexdigest(),
                "loss_sha256": self._loss.hexdigest(),
            }
            yield {"conv_id": part["conv_id"]} | self._counts | digests
            self._start_over()

    def _start_over(self) -> None:
        self._turns, self._loss = sha256(), sha256()
        self._counts = dict.fromkeys(
            ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
        )


def _id_field(df: DataFrame) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}"
