"""Chat formatting at the level of tokens.

Each part of a conversation is encoded by itself, and control tokens, whose ids no text can produce, are
put between the parts. Where the parts begin follows from running sums of their lengths, and so does the
loss mask. Control strings inside a text are escaped all the same, so the formatted text is safe to encode
again as a whole and can be read back.

A turn reads ``[INST]`` role ``[/INST]`` text ``</s>``, with nothing between these or between turns.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: In the order of their ids, which follow the vocabulary's.
CONTROLS = ("[INST]", "[/INST]", "</s>")
#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    """Puts a backslash after the first character of each control string, and one more where some are there."""
    return re.sub(r"([<\[])(\\*)(?=/?(?:s>|INST\]))", r"\1\2\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])(\\*)\\(?=/?(?:s>|INST\]))", r"\1\2", text)


class Format:
    """Encodes texts with a rank file of ``tiktoken`` and control tokens after its last id."""

    def __init__(self, ranks_file: str):
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={c: self.first + i for i, c in enumerate(CONTROLS)})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(escape(text))

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode_bytes(ids).decode()


def encode_turns(rows: DataFrame, ranks_file: str) -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text`` as ``ids`` of the turn, of which ``lead`` come before the text's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = Format(ranks_file)
        opening, close, end = (chat.first + i for i in range(3))
        for batch in batches:
            ids, lead = [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                head = [opening, *chat.encode(role), close]
                lead.append(len(head))
                ids.append([*head, *chat.encode(text), end])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv", "turn", "role")), pa.array(ids, pa.list_(pa.int32())), pa.array(lead, pa.int32())],
                ["conv", "turn", "role", "ids", "lead"])

    kinds = dict(rows.dtypes)
    return rows.select("conv", "turn", "role", "text").mapInArrow(
        run, f"conv {kinds['conv']}, turn {kinds['turn']}, role string, ids array<int>, lead int")


def format_chats(df: DataFrame, ranks_file: str, learn_from: str = "assistant") -> DataFrame:
    """Conversations as token ids: a row for each turn (``conv_id``, ``ids``, ``start``, ``learn_start``, ``learn_end``).

    ``df`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's ids are those of its rows by ``start``, the
    place of a row's first id. The loss mask covers the places from ``learn_start`` up to ``learn_end``: the text,
    without marks, where the role is ``learn_from``, else nothing.

    A null role or text is empty. Rows without a turn come first; rows with equal turns are ordered by role and
    ids, and repeated rows are all kept. Rows without a ``conv_id`` make one conversation.
    """
    rows = df.select(F.col("conv_id").alias("conv"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    before = Window.partitionBy("conv").orderBy("turn", "role", "ids").rowsBetween(Window.unboundedPreceding, -1)
    text = F.col("start") + F.col("lead")
    return encode_turns(rows, ranks_file) \
        .withColumn("start", F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0)).cast("long")) \
        .select(F.col("conv").alias("conv_id"), "ids", "start", text.alias("learn_start"), F.when(
            F.col("role") == learn_from, F.col("start") + F.size("ids") - 1).otherwise(text).alias("learn_end"))


class Digest:
    """What can be read back of one conversation, turn after turn."""

    def __init__(self, conv):
        self.conv, self.turns, self.learnt, self.chars = conv, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, chat: Format, ids: np.ndarray, learn: slice) -> None:
        marks = np.flatnonzero(ids >= chat.first)
        if [i - chat.first for i in ids[marks]] != [0, 1, 2] or marks[0] != 0 or marks[2] != len(ids) - 1:
            raise ValueError("a turn's marks are missing or out of order")
        role, text = (chat.decode(ids[a + 1:b].tolist()) for a, b in zip(marks[:-1], marks[1:]))
        self.turns += 1
        self.chars += len(role) + len(text) + sum(map(len, CONTROLS))
        self.all.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        learnt = unescape(chat.decode(ids[learn].tolist()))
        self.learnt += len(learnt)
        self.loss.update(learnt.encode())

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.learnt, self.loss.hexdigest(), self.chars


def read_back(chats: DataFrame, ranks_file: str) -> DataFrame:
    """Digests of formatted conversations, decoded from their ids and mask alone.

    By ``conv_id``: ``n_turns``; ``turns_sha256`` of role, newline, text and newline of every turn; ``loss_chars``
    and ``loss_sha256`` of the text under the loss mask; ``formatted_chars``, with marks and escapes. Turns are read
    one after another, so a long conversation needs no more memory than a short one.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = dict(chats.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, now, conv_type = Format(ranks_file), None, None
        for batch in batches:
            done, conv_type = [], batch.schema.field("conv_id").type
            starts = [batch[c].to_numpy() for c in ("start", "learn_start", "learn_end")]
            for i, conv in enumerate(batch["conv_id"].to_pylist()):
                if now is None or now.conv != conv:
                    done += [now.row()] if now else []
                    now = Digest(conv)
                at, begin, end = (int(s[i]) for s in starts)
                now.add(chat, batch["ids"][i].values.to_numpy(), slice(begin - at, end - at))
            yield rows(done, conv_type)
        if now:
            yield rows([now.row()], conv_type)

    def rows(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(names)
        types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return chats.repartition("conv_id").sortWithinPartitions("conv_id", "start") \
        .mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def chat_digests(df: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Formats the conversations in ``df`` and reads them back. The rank file is by default the one in ``TOKENIZER_DIR``."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return read_back(format_chats(df, ranks_file), ranks_file)
