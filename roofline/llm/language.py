"""Language identification by cross-parsing entropy.

A text is parsed greedily into the longest phrases that occur in a language's sample
text, walking the sample's suffix automaton. A text in the sample's language needs
few phrases, one in another language many; the language with the fewest phrases,
relative to what texts of that language usually need, wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = 64  # columns of the transition table: blank, letters outside the samples, and the commonest letters
BLANK, RARE = 0, 1
STRIDE = 256  # characters after which a parse starts anew, so that parts of a text run side by side
AT_ONCE = 1 << 20  # characters held as numbers at once


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``, by state and symbol."""
    moves: list[dict[int, int]] = [{}]
    suffix, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        suffix.append(0)
        length.append(length[last] + 1)
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = suffix[state]
        if state < 0:
            continue
        target = moves[state][symbol]
        if length[target] > length[state] + 1:
            split = len(moves)
            moves.append(dict(moves[target]))
            suffix.append(suffix[target])
            length.append(length[state] + 1)
            suffix[target] = split
            while state >= 0 and moves[state].get(symbol) == target:
                moves[state][symbol] = split
                state = suffix[state]
            target = split
        suffix[new] = target
    return moves


class LanguageModel:
    """The suffix automata of one sample text per language, as one transition table.

    An entry holds the next state's place in the table, and in its lowest bit whether
    the step began a new phrase because the old one could not be continued. Every letter
    of the samples is a symbol of its own; moves by those too rare for a column of the
    table are kept in a sorted list.
    """

    def __init__(self, samples: dict[str, str], usual: dict[str, str] | None = None):
        self.languages = sorted(samples)
        letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        self.n_symbols = max(SYMBOLS, RARE + 1 + len(letters))
        kind = np.min_scalar_type(self.n_symbols)
        self.codes = np.fromiter((RARE if chr(k).isalpha() else BLANK for k in range(0x110000)), kind, 0x110000)
        for k, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))):
            self.codes[ord(c)] = RARE + 1 + k
        tables, self.roots, size = [], [], 0
        scarce: dict[int, int] = {}
        for language in self.languages:
            found = suffix_automaton(self.symbols([samples[language]])[0].tolist())
            moves = np.full((len(found), SYMBOLS), -1, np.int64)
            for state, targets in enumerate(found):
                for symbol, target in targets.items():
                    if symbol < SYMBOLS:
                        moves[state, symbol] = target
                    else:
                        scarce[SYMBOLS * (size + state) * self.n_symbols + symbol] = SYMBOLS * (size + target)
            again = np.maximum(moves[0], 0)
            step = np.where(moves < 0, 2 * SYMBOLS * (size + again) + 1, 2 * SYMBOLS * (size + moves))
            tables.append(step.astype(np.int32).ravel())
            self.roots.append(SYMBOLS * size)
            size += len(moves)
        self.scarce = np.array(sorted(scarce), np.int64)
        self.scarce_moves = np.array([scarce[k] for k in sorted(scarce)], np.int32)
        self.table = np.concatenate(tables) if tables else np.zeros(0, np.int32)
        self.usual = self.balanced([usual[x] for x in self.languages]) if usual else np.ones(len(self.languages))

    def balanced(self, texts: list[str]) -> np.ndarray:
        """How many phrases a symbol count under each language, from one text per language outside its sample.

        A short sample makes every text need many phrases, so a language's own rate alone
        would draw other languages' texts to it. These rates put each pair of languages'
        texts equally far on their own side, averaged over the pairs. A language whose text
        has no letter gets the mean of the others.
        """
        phrases, n, letters = self.phrases(texts)
        known = np.flatnonzero(letters)
        usual = np.ones(len(texts))
        if len(known):
            rates = np.log(phrases[np.ix_(known, known)] / n[known, None])
            found = np.exp((np.diagonal(rates) + rates.mean(axis=0) - rates.mean(axis=1)) / 2)
            usual[:] = found.mean()
            usual[known] = found
        return usual

    def scarce_steps(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Table entries for symbols without a column, from states (languages x places)."""

        def look(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys = start.astype(np.int64) * self.n_symbols + symbol
            at = np.minimum(np.searchsorted(self.scarce, keys), len(self.scarce) - 1)
            return self.scarce[at] == keys, self.scarce_moves[at]

        roots = np.broadcast_to(np.array(self.roots, np.int32)[:, None], state.shape)
        (goes, target), (begins, first) = look(state), look(roots)
        return np.where(goes, 2 * target, 2 * np.where(begins, first, roots) + 1)

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' symbols in one array, runs of anything but letters as one blank, and each text's end in it."""
        lowered = [t.lower() for t in texts]
        codes = self.codes[np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(t) for t in lowered])
        before = np.concatenate([[BLANK], codes[:-1]])
        before[ends[:-1][ends[:-1] < len(codes)]] = BLANK
        kept = (codes != BLANK) | (before != BLANK)
        return codes[kept], np.concatenate([[0], np.cumsum(kept)])[ends]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: phrases under each language (texts x languages), symbols, and letters."""
        symbols, ends = self.symbols(texts)
        starts = np.concatenate([[0], ends[:-1]])
        n = ends - starts
        letters = np.concatenate([[0], np.cumsum(symbols != BLANK)])
        parts = -(-n // STRIDE)
        owner = np.repeat(np.arange(len(texts)), parts)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = starts[owner] + part * STRIDE
        length = np.minimum(ends[owner] - at, STRIDE)
        order = np.argsort(-length, kind="stable")
        at, length, owner = at[order], length[order], owner[order]
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(at), axis=1)
        new = np.ones((len(self.languages), len(at)), np.int32)
        for k in range(length[0] if len(length) else 0):
            going = np.searchsorted(-length, -k, "left")  # parts longer than k come first
            now = symbols[at[:going] + k]
            if len(self.scarce):
                step = self.table[state[:, :going] + np.minimum(now, SYMBOLS - 1)]
                rare = np.flatnonzero(now >= SYMBOLS)
                step[:, rare] = self.scarce_steps(state[:, rare], now[rare])
            else:
                step = self.table[state[:, :going] + now]
            new[:, :going] += step & (k > 0)  # the first phrase counts from the start
            state[:, :going] = step >> 1
        counts = np.stack([np.bincount(owner, row, len(texts)) for row in new], axis=1) if len(new) else new.T
        return counts, n, letters[ends] - letters[starts]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and how far ahead it is: 1 less its share of the runner-up's phrases."""
        if not self.languages:
            return ["und"] * len(texts), [0.0] * len(texts)
        whole = [t or "" for t in texts]
        pieces = [(k, t[a : a + AT_ONCE]) for k, t in enumerate(whole) for a in range(0, len(t), AT_ONCE)]
        phrases, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        while pieces:
            size = np.cumsum([len(t) for _, t in pieces])
            now = max(1, int(np.searchsorted(size, AT_ONCE, "right")))
            counts, _, some = self.phrases([t for _, t in pieces[:now]])
            owners = [k for k, _ in pieces[:now]]
            np.add.at(phrases, owners, counts)
            np.add.at(letters, owners, some)
            pieces = pieces[now:]
        relative = phrases / self.usual
        best = np.argmin(relative, axis=1)
        ranked = np.sort(relative, axis=1)
        ahead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if ranked.shape[1] > 1 else np.ones(len(texts))
        return (
            [self.languages[b] if some else "und" for b, some in zip(best, letters, strict=True)],
            np.where(letters > 0, ahead, 0.0).tolist(),
        )


def halves(texts: list[str]) -> tuple[str, str]:
    """Every other text, and the rest; a single text is cut in two."""
    if len(texts) == 1:
        middle = (len(texts[0]) + 1) // 2
        texts = [texts[0][:middle], texts[0][middle:]]
    return "\n".join(texts[::2]), "\n".join(texts[1::2])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = 64, row_chars: int = 400) -> LanguageModel:
    """A model from at most ``rows`` labelled rows per language, a stretch of ``row_chars`` characters of each.

    The rows are picked by a hash of their text, the same ones however the table is
    partitioned, and so is the place of the stretch in the whole text; runs of anything
    but letters count as one character. Half of each language's rows make the sample that texts are parsed with,
    the other half tells how many phrases texts usually need. Rows without a letter or
    language are passed over; without any row the model knows no language.
    """
    known = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("pick")
    )
    chosen = known.groupBy("lang", F.pmod("pick", F.lit(rows)).alias("slot")).agg(F.min("pick").alias("pick"))
    letters = F.trim(F.regexp_replace("text", r"\P{L}+", " "))
    picked = known.join(F.broadcast(chosen), ["lang", "pick"]).withColumn("text", letters)
    start = F.pmod("pick", F.greatest(F.length("text") - row_chars + 1, F.lit(1))).cast("int") + 1
    picked = picked.select("lang", "slot", F.substr("text", start, F.lit(row_chars)).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(picked.distinct().collect()):
        held = texts.setdefault(row.lang, [])
        if row.text not in held:
            held.append(row.text)
    split = {lang: halves(held) for lang, held in texts.items()}
    return LanguageModel({lang: half for lang, (half, _) in split.items()}, {lang: half for lang, (_, half) in split.items()})


def identify(text: Column, model: LanguageModel) -> Column:
    """struct(lang_pred, score) of each text; lang_pred is 'und' and score 0 without any letter."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, scores = model.predict(column.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return F.arrow_udf(batches, "struct<lang_pred: string, score: double>")(text)


def languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) per document, from its whole text alone.

    Missing texts and those without a letter get 'und' and score 0. Ties go to the
    language that sorts first. Repeated rows are returned as often as they occur; extra
    columns are left out.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), identify(F.col(text), model).alias("found"))
    return found.select("doc_id", "found.*")
