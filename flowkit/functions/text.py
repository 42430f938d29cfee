"""Text tokenisation with the semantics of a JVM ``String.split(" ")``.

``split(" ")`` on the JVM cuts at every single space, keeps empty tokens
produced by leading or doubled spaces, drops trailing empty tokens, turns an
empty string into one empty token and a string of only spaces into no token
at all.  Spark's ``split`` keeps trailing empty tokens, so the rule is
rebuilt from ``rtrim`` (which removes only U+0020) and ``split``.  Tabs,
carriage returns, case and Unicode are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(line: Column | str, drop_empty: bool = False) -> Column:
    """Array of the space-separated tokens of ``line`` (null stays null)."""
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    tokens = (F.when(c == "", F.array(F.lit("")))
              .when(trimmed == "", F.array().cast("array<string>"))
              .otherwise(F.split(trimmed, " ", -1)))
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens


def explode_tokens(df, line: str, word: str = "word", keep: tuple = (),
                   with_pos: str | None = None, drop_empty: bool = False):
    """One row per token of ``line``; ``keep`` columns are carried along."""
    cols = [F.col(k) for k in keep]
    toks = tokenize(line, drop_empty=drop_empty)
    if with_pos:
        return df.select(*cols, F.posexplode(toks).alias(with_pos, word))
    return df.select(*cols, F.explode(toks).alias(word))


def count_words(df, line: str, word: str = "word", cnt: str = "cnt",
                keys: tuple = ()):
    """Occurrences of every token, optionally per extra key columns.

    Planned as scan, generate, partial hash aggregate, shuffle on the word,
    final aggregate: a hot word is pre-combined on the map side, so no task
    receives more than one partial count per word and map task.
    """
    tokens = explode_tokens(df, line, word=word, keep=keys)
    return tokens.groupBy(*keys, word).agg(F.count(F.lit(1)).alias(cnt))
