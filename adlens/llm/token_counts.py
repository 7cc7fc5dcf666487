"""Token counts by greedy longest match, without building the pieces.

The vocabulary becomes a trie with failure links (Song et al., "Fast WordPiece
Tokenization", 2021).  When no edge continues a node's string, its failure link
leads to the node for what is left after the longest pieces are cut off, and a
number stored beside the link says how many pieces that were.  Each character
is thus looked at a constant number of times on average, and only numbers are
added up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WORD_START = "▁"


def _fallback(character: str) -> int:
    """A character that is no piece costs one token for each of its bytes."""
    return len(character.encode("utf-8", "surrogatepass"))


class PieceCounter(dict):
    """Maps a word to its number of tokens; remembers words it has seen."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        whole = {p for p in pieces if p}
        edges: list[dict[str, int]] = [{}]
        ends = [False]
        for piece in sorted(whole):
            node = 0
            for c in piece:
                if c not in edges[node]:
                    edges[node][c] = len(edges)
                    edges.append({})
                    ends.append(False)
                node = edges[node][c]
            ends[node] = True
        link, popped = [0] * len(edges), [0] * len(edges)
        queue = deque()
        for c, node in edges[0].items():
            popped[node] = 1 if ends[node] else _fallback(c)
            queue.append(node)
        while queue:  # by length, so links always lead to finished nodes
            parent = queue.popleft()
            for c, node in edges[parent].items():
                queue.append(node)
                if ends[node]:
                    popped[node] = 1
                    continue
                back, count = link[parent], popped[parent]
                while back and c not in edges[back]:
                    back, count = link[back], count + popped[back]
                if c in edges[back]:
                    link[node], popped[node] = edges[back][c], count
                else:
                    popped[node] = count + _fallback(c)
        self.edges, self.link, self.popped = edges, link, popped

    def __reduce__(self):
        return _restored, (self.edges, self.link, self.popped)

    def __missing__(self, word: str) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        node = count = 0
        for c in WORD_START + word:
            while node and c not in edges[node]:
                count += popped[node]
                node = link[node]
            if c in edges[node]:
                node = edges[node][c]
            else:
                count += _fallback(c)
        while node:
            count += popped[node]
            node = link[node]
        self[word] = count
        return count


def _restored(edges: list[dict[str, int]], link: list[int], popped: list[int]) -> PieceCounter:
    made = PieceCounter(())
    made.edges, made.link, made.popped = edges, link, popped
    return made


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file (no control or byte pieces)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in odd)]


def count_tokens(documents: DataFrame, pieces: Iterable[str], key: str = "doc_id", text: str = "text", max_remembered: int = 200_000) -> DataFrame:
    """``doc_id``, ``words`` and ``tokens`` for every document.

    ``pieces`` mark the start of a word by U+2581.  Words are separated by white
    space.  From each word, the longest piece that fits is cut off again and
    again; a character that no piece fits costs one token per UTF-8 byte.  Null
    and empty texts have no words and no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @pandas_udf("struct<words:bigint,tokens:bigint>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter, rows = shared.value, []
        for value in texts:
            words = value.split() if value else []
            rows.append((len(words), sum(map(counter.__getitem__, words))))
            if len(counter) > max_remembered:
                counter.clear()
        return pd.DataFrame(rows, columns=["words", "tokens"])

    return documents.select(F.col(key).alias("doc_id"), counted(text).alias("_n")).select("doc_id", "_n.words", "_n.tokens")
