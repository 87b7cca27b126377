"""Format conversations for fine-tuning, with a loss mask over the assistant's responses."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    collect_list,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from prepkit.functions.columns import col
from prepkit.llm.frames import text_or_empty, with_struct_fields
from prepkit.llm.templates import Template
from prepkit.operators.ranking import number_rows

TURNS_PER_PART = 1_024
_RENDERED_SCHEMA = (
    "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_PARTS_PER_BATCH = 256


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see :mod:`prepkit.llm.templates`) with its control strings and constants."""

    source: str
    controls: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )

    def compile(self, add_generation_prompt: bool = False) -> Template:
        """Compile the template with this format's constants bound."""
        constants = {**self.constants, "add_generation_prompt": add_generation_prompt}
        return Template(self.source, constants)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control string."""
        text = text.replace("\\", "\\\\")
        for control in self.controls:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` and return the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT = ChatFormat(
    source="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == 'user' -%}
                [INST]{{ message.content }}[/INST]
            {%- elif message.role == 'assistant' -%}
                [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%}
                [ROLE]{{ message.role }}[/ROLE]{{ message.content + eos_token }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[REPLY]{% endif -%}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)
_INSTRUCT_TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[REPLY\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>",
    re.DOTALL,
)


def parse_instruct_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse ``INSTRUCT``-formatted text into an unescaped ``(role, text)`` pair per turn."""
    turns = []
    for match in _INSTRUCT_TURN.finditer(formatted):
        role = match["role"] if match.lastgroup == "other" else match.lastgroup
        turns.append(
            (ChatFormat.unescape(role), ChatFormat.unescape(match[match.lastgroup]))
        )
    return turns


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    *,
    add_generation_prompt: bool = False,
    part_turns: int = TURNS_PER_PART,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render a DataFrame of turns as ``(id, part, n_parts, formatted, loss_spans)``.

    Each conversation produces one row. Conversations with more than ``part_turns`` turns are split
    into several rows, rendered by separate tasks; concatenate them in ``part`` order to get the
    full text. ``loss_spans`` holds the code point offsets of each row's generation blocks. Roles
    and texts are escaped before rendering, so input text cannot inject a turn.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows become
    repeated turns. A null role or text is treated as empty, and all rows with a null id form one
    conversation. Other columns are ignored.
    """
    template = chat_format.compile(add_generation_prompt)
    messages_df = turns.select(
        struct(col(id_column).alias("id")).alias("conversation"),
        col(turn_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("content"),
    )
    order_by = [asc_nulls_last("turn"), F.col("role"), F.col("content")]
    parts_df = (
        number_rows(messages_df, ["conversation"], order_by)
        .groupBy(
            "conversation",
            "group_rows",
            expr(f"(position - 1) DIV {part_turns} AS part"),
        )
        .agg(
            sort_array(collect_list(struct("position", "role", "content"))).alias(
                "turns"
            )
        )
    )
    rendered_type = to_arrow_type(StructType.fromDDL(_RENDERED_SCHEMA))

    def render_part(part: dict) -> tuple[str, list[tuple[int, int]]]:
        messages = [
            {name: chat_format.escape(turn[name]) for name in ("role", "content")}
            for turn in part["turns"]
        ]
        return template.render(
            messages, part["turns"][0]["position"] - 1, part["group_rows"]
        )

    @arrow_udf(_RENDERED_SCHEMA)
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch[start : start + _PARTS_PER_BATCH].to_pylist()
                yield pa.array(map(render_part, chunk), rendered_type)

    return with_struct_fields(
        parts_df, render(struct("turns", "group_rows")), _RENDERED_SCHEMA
    ).select(
        F.col("conversation.id").alias(id_column),
        "part",
        ceil(F.col("group_rows") / part_turns).alias("n_parts"),
        "formatted",
        "loss_spans",
    )
