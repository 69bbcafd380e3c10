"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from crawlframe.functions.expressions import bind
from crawlframe.llm.reply_trees import select_best_paths

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a conversation as ``start``, then ``role_mark``, role, ``text_mark``, text and ``end`` for each turn.

    Roles and texts are escaped to prevent control string injection: an embedded control string gets a backslash
    after its first character, and existing backslashes are doubled. The escaping is reversible.
    """

    start: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<unk>",
        "<|endoftext|>",
    )
    """Additional strings to escape because tokenizers or other templates treat them as special."""
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two or more characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.role_mark, self.text_mark, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        start_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\|{start_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.text_mark, 1), self.role_mark, -1
            )
            text = substring_index(turn, self.text_mark, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each span. Fixed-width UTF-32 avoids scanning from the start for each one."""

        def read_span(utf32: Column, span: Column) -> Column:
            content = substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
            return self.unescape(
                decode(concat(lit(_UTF32_BYTE_ORDER_MARK), content), "UTF-32")
            )

        return bind(
            encode(formatted, "UTF-32"),
            lambda utf32: transform(loss_spans, lambda s: read_span(utf32, s)),
        )


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Return one formatted conversation per path chosen by ``select_best_paths``.

    The output columns are ``conv_id``, ``branch``, ``score``, the ``formatted`` text and ``loss_spans``: the ``start``
    and exclusive ``end``, in code points, of each text from the trained role. An empty text produces an empty span,
    and empty input returns an empty DataFrame. See ``select_best_paths`` for how malformed messages are handled.
    """
    turns = select_best_paths(messages, branches).withColumns(
        {
            "header": concat(
                lit(template.role_mark),
                template.escape(col("role")),
                lit(template.text_mark),
            ),
            "text": template.escape(col("text")),
        }
    )
    running_window = Window.partitionBy("conv_id", "branch").orderBy("turn")
    turn_length = length("header") + length("text") + len(template.end)
    text_end = (
        F.sum(turn_length).over(running_window)
        + len(template.start)
        - len(template.end)
    ).cast("int")
    span = struct((col("end") - length("text")).alias("start"), "end")
    turn = struct(
        "turn",
        concat("header", "text", lit(template.end)).alias("written"),
        when(col("role") == template.trained_role, span).alias("span"),
    )
    conversations = (
        turns.withColumn("end", text_end)
        .groupBy("conv_id", "branch", "score")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
    return conversations.select(
        "conv_id",
        "branch",
        "score",
        concat_ws("", lit(template.start), "turns.written").alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
    )
