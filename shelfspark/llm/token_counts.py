"""Token counts of whole texts without making token ids.

A byte-level BPE tokenizer never merges across pre-tokens (a word with its leading
blank, a run of digits, of signs or of blanks). Each task therefore counts the pieces
of every distinct pre-token once, joins those counts to the pre-token frequencies of
its documents, and adds them up. Only the counts leave the task: a shuffled table of
all documents' pre-tokens would be larger than the texts.
"""

from __future__ import annotations

import os
from collections import Counter

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm.tables import map_columns

# The published split pattern of byte-level BPE.
PRE_TOKENS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
              r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class PieceCounts:
    """Tokens per text for one tokenizer file; keeps the counts of pre-tokens seen before."""

    limit = 1_000_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = regex.compile(PRE_TOKENS).findall
        self.pieces: dict[str, int] = {}
        special = [regex.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def _learn(self, pre_tokens: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)
        self.pieces.update(zip(pre_tokens, map(len, found), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as that one token."""
        frequencies, totals = [], []
        for text in texts:
            total, parts = 0, [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                total = len(parts) - 1
            totals.append(total)
            frequencies.append(Counter(self.split(parts[0]) if len(parts) == 1 else
                                       [pre_token for part in parts for pre_token in self.split(part)]))
        if len(self.pieces) > self.limit:
            self.pieces.clear()
        new = {pre_token for found in frequencies for pre_token in found if pre_token not in self.pieces}
        self._learn(sorted(new))
        pieces = self.pieces
        return [total + sum([pieces[pre_token] * n for pre_token, n in found.items()])
                for total, found in zip(totals, frequencies, strict=True)]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``tokenizer_file`` is a byte-level BPE definition in JSON, without added prefix
    blank, on the machine that plans the job; it travels to the tasks. Counts equal
    the library's own encoding without begin and end tokens. A null text counts as
    empty. Repeated rows give repeated results; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    made: list[PieceCounts] = []

    def run(columns: dict) -> dict:
        if not made:
            made.append(PieceCounts(definition.value))
        return {"doc_id": columns["doc_id"], "n_bytes": columns["n_bytes"], "n_tokens": made[0].count(columns["text"])}

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_columns(rows, run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
