"""Text cleaning and text statistics as Column expressions (all JVM-side, no Python UDFs).

Token patterns use Unicode classes (``\\p{L}``, ``(?U)\\s``): Java's plain ``\\w`` and ``\\s`` are
ASCII-only, while the data is multilingual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Maximal runs of two or more Unicode letters, digits or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"
#: White space in the sense of Unicode's White_Space property.
WHITESPACE = r"(?U)\s+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_words(col: Column | str) -> Column:
    """Split on runs of white space, dropping the empty pieces at either end."""
    return F.filter(F.split(_c(col), WHITESPACE), lambda t: t != F.lit(""))


def drop_prefixed_tokens(col: Column | str, prefix: str) -> Column:
    """White-space tokens not starting with ``prefix`` (case-sensitive), re-joined with single spaces."""
    kept = F.filter(split_words(col), lambda t: ~t.startswith(prefix))
    return F.when(_c(col).isNull(), None).otherwise(F.array_join(kept, " "))


def strip_bracket_spans(col: Column | str) -> Column:
    """Delete every span from ``[`` through the next ``]``; an unclosed ``[`` deletes the rest."""
    return F.regexp_replace(_c(col), r"\[[^\]]*\]?", "")


def flatten_newlines(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), "\n", " ")


def collapse_whitespace(col: Column | str) -> Column:
    """Runs of white space (newlines included) become one space; ends are trimmed."""
    return F.trim(F.regexp_replace(_c(col), WHITESPACE, " "))


def word_tokens(col: Column | str, lowercase: bool = True) -> Column:
    """Array of word tokens (2+ letters, digits or underscores) in text order."""
    c = F.lower(_c(col)) if lowercase else _c(col)
    return F.regexp_extract_all(c, F.lit(f"({WORD_TOKEN})"), 1)


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by adjacent token pairs joined by one space.

    Pass a column *reference* (materialise the tokens with ``withColumn`` first): an expression
    here would be re-evaluated for every pair inside the lambda.
    """
    n = F.size(tokens)
    pairs = F.zip_with(F.slice(tokens, 1, F.greatest(n - 1, F.lit(1))), F.slice(tokens, 2, F.greatest(n - 1, F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.when(n > 1, F.concat(tokens, pairs)).otherwise(tokens)


def count_chars(col: Column | str, charset: str) -> Column:
    """How many characters of ``col`` belong to ``charset`` (code points)."""
    c = _c(col)
    return F.length(c) - F.length(F.translate(c, charset, ""))


def count_matches(col: Column | str, pattern: str) -> Column:
    return F.regexp_count(_c(col), F.lit(pattern))


def contains_any(col: Column | str, needles: Sequence[str]) -> Column:
    c = _c(col)
    out = F.lit(False)
    for n in needles:
        out = out | F.contains(c, F.lit(n))
    return out


def boundary_sentences(col: Column | str) -> tuple[Column, Column]:
    """First and last sentence (a sentence ends at . ! ? or the end of the text)."""
    sents = F.filter(F.transform(F.regexp_extract_all(_c(col), F.lit(r"([^.!?]+[.!?]*)"), 1), lambda s: F.trim(s)),
                     lambda s: s != "")
    return F.get(sents, 0), F.element_at(sents, -1)


def segment_keywords(col: Column | str, words: Sequence[str]) -> Column:
    """Split unspaced text on keywords (longest first), keeping the rest as chunks, in order."""
    import re
    alternation = "|".join(re.escape(w) for w in sorted(words, key=lambda w: (-len(w), w)))
    pieces = F.regexp_extract_all(_c(col), F.lit(f"({alternation}|(?:(?!{alternation}).)+)"), 1)
    return F.filter(pieces, lambda p: p != "")


def fixed_chunks(col: Column | str, size: int) -> Column:
    """Non-overlapping chunks of ``size`` characters (the last may be shorter)."""
    return F.regexp_extract_all(_c(col), F.lit(f"(.{{1,{size}}})"), 1)


def expand_lexicon(col: Column | str, lexicon: Sequence[tuple[str, str]]) -> Column:
    """Append, in lexicon order, the gloss of every symbol present in the text (nothing if none is)."""
    entries = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(g).alias("g")) for s, g in lexicon])
    glosses = F.transform(F.filter(entries, lambda e: F.contains(_c(col), e["s"])), lambda e: e["g"])
    return F.when(F.size(glosses) > 0, F.concat_ws(" ", _c(col), F.array_join(glosses, " "))).otherwise(_c(col))


#: English number words and their digits (as the transcripts spell them).
NUMBER_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
                "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}


def words_to_digits(col: Column | str) -> Column:
    """Digits of a transcript: its own digits if it has any, else the number words mapped to
    digits; spaces removed."""
    c = F.lower(_c(col))
    mapping = F.create_map(*[x for k, v in NUMBER_WORDS.items() for x in (F.lit(k), F.lit(v))])
    spelled = F.array_join(F.transform(F.split(F.trim(c), r"\s+"), lambda w: F.coalesce(F.try_element_at(mapping, w), w)), "")
    return F.when(c.rlike("[0-9]"), F.regexp_replace(c, r"\s+", "")).otherwise(spelled)


def render_choice_prompt(question: Column, options: Sequence[Column]) -> Column:
    """A–D multiple-choice prompt ending with 'Answer:'."""
    letters = "ABCD"
    parts = [question] + [F.concat(F.lit(f"\n{letters[i]}. "), o) for i, o in enumerate(options)] + [F.lit("\nAnswer:")]
    return F.concat(*parts)


def extract_choice(col: Column | str) -> Column:
    """'Answer: X' (X in A-D) -> 0-3; anything else -> null."""
    letter = F.regexp_extract(_c(col), r"Answer:\s*([A-D])", 1)
    return F.when(letter != "", F.ascii(letter) - F.lit(65))


def text_pair_stats(a: Column | str, b: Column | str) -> dict[str, Column]:
    """Statistics of two texts: ``length_band`` by their mean length (Short below 50 characters, Medium below 100, else Long),
    ``total_words``, ``length_diff``, and ``shared_words``, the share of their different words that both have."""
    a, b = _c(a), _c(b)
    mean = (F.char_length(a) + F.char_length(b)) / 2
    either = F.size(F.array_union(split_words(a), split_words(b)))
    return {"length_band": F.when(mean < 50, "Short").when(mean < 100, "Medium").otherwise("Long"),
            "total_words": F.size(split_words(a)) + F.size(split_words(b)),
            "length_diff": F.abs(F.char_length(a) - F.char_length(b)),
            "shared_words": F.size(F.array_intersect(split_words(a), split_words(b))) / F.greatest(either, F.lit(1))}


def letters(col: Column | str) -> Column:
    """The characters of a text in lower case behind a ``^``, without outer white space; just that mark for null."""
    folded = F.lower(F.upper(collapse_whitespace(F.coalesce(_c(col), F.lit("")))))
    return F.split(F.concat(F.lit("^"), folded), "")
