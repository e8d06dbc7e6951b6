"""Column expressions that clean post text: sentences, words, keep rules, lemmas.

Every rule is a JVM-side expression (regular expressions and higher-order array
functions), so cleaning a post is one projection with no shuffle and no Python.

Rules:

1. Null text counts as ''.
2. Sentences: split after '.', '!' or '?' wherever a run of spaces, tabs, CR or LF
   follows; the run is removed. An empty text is one empty sentence.
3. Words: remove the clitics n't 's 'm 'd 're 've 'll (any case) where a non-letter,
   non-digit or the end follows, then take maximal runs of letters and digits joined
   by single '-', "'", '.', '/' or '_'. Combining marks are not letters.
4. Keep a word if it is not a stop word (case-sensitive by default), is made only of
   letters and digits, is not all digits, and does not start with an upper-case
   letter unless it opens its sentence or is 'I'.
5. Lower-case, then take the noun lemma (see ``lemma``).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace run after sentence-final punctuation.
SENTENCE_BREAK = r"(?<=[.!?])[ \t\r\n]+"
# A clitic that no letter or digit follows; clitics can follow each other.
CLITIC = r"(?i)(n't|'(?:s|m|d|re|ve|ll))(?![\p{L}\p{Nd}])"
# A word: letters and digits, optionally joined by single connectors.
WORD = r"[\p{L}\p{Nd}]+(?:[-'./_][\p{L}\p{Nd}]+)*"
# A token of letters and digits only.
ALPHANUMERIC = r"^[\p{L}\p{Nd}]+$"
# A plain number: digits, or digits with one '.' between digits.
NUMBER = r"^\p{Nd}+(?:\.\p{Nd}+)?$"
# Digits only.
DIGITS = r"^\p{Nd}+$"
# Starts with an upper-case letter.
UPPER_START = r"^\p{Lu}"

# Noun suffix rewrites tried by the lemmatizer: (suffix, replacement).
NOUN_SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]


def text_or_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def sentences(text: Column) -> Column:
    """array<string>: the sentences of ``text`` in order."""
    return F.split(text_or_empty(text), SENTENCE_BREAK, -1)


def words(sentence: Column) -> Column:
    """array<string>: the words of one sentence in order, case kept."""
    stripped = F.regexp_replace(sentence, CLITIC, "")
    return F.regexp_extract_all(stripped, F.lit(WORD), F.lit(0))


def is_alphanumeric(token: Column) -> Column:
    return token.rlike(ALPHANUMERIC)


def is_number(token: Column) -> Column:
    return token.rlike(NUMBER)


def is_proper_noun(token: Column, index: Column) -> Column:
    """Capitalised and not the sentence's first word, and not 'I'."""
    return token.rlike(UPPER_START) & (index > 0) & (token != F.lit("I"))


def suffix_candidates(word: Column) -> Column:
    """array<string>: the word and each applicable suffix rewrite (null if not applicable)."""
    rewrites = [
        F.when(
            word.endswith(suffix),
            F.concat(F.left(word, F.length(word) - F.lit(len(suffix))), F.lit(replacement)),
        )
        for suffix, replacement in NOUN_SUFFIX_RULES
    ]
    return F.array(word, *rewrites)


def has_noun_suffix(word: Column) -> Column:
    """Some suffix rewrite applies to ``word``."""
    return reduce(Column.__or__, [word.endswith(suffix) for suffix, _ in NOUN_SUFFIX_RULES])


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_list(values: Iterable[str]) -> str:
    return ", ".join(sql_string(v) for v in values)


class Lexicon:
    """A noun lexicon small enough to inline in the plan.

    ``irregular`` maps irregular forms to their lemma; ``forms`` holds every form.
    """

    def __init__(self, irregular: dict[str, str], forms: Iterable[str]):
        self.irregular = dict(irregular)
        self.forms = sorted(set(forms))

    def lemma_sql(self, word: str) -> str:
        """SQL for the noun lemma of the lower-case word expression ``word``.

        An irregular form gives its lemma; else the shortest, then first in code-point
        order, of the word and its suffix rewrites that is a lexicon form; else the word.
        """
        parts = []
        if self.irregular:
            keys = sorted(self.irregular)
            values = [self.irregular[k] for k in keys]
            table = f"map_from_arrays(array({_sql_list(keys)}), array({_sql_list(values)}))"
            parts.append(f"try_element_at({table}, {word})")
        if self.forms:
            rewrites = ", ".join(
                f"CASE WHEN endswith({word}, {sql_string(suffix)}) "
                f"THEN concat(left({word}, length({word}) - {len(suffix)}), {sql_string(replacement)}) END"
                for suffix, replacement in NOUN_SUFFIX_RULES
            )
            found = f"filter(array({word}, {rewrites}), c_ -> c_ IS NOT NULL AND c_ IN ({_sql_list(self.forms)}))"
            parts.append(f"array_min(transform({found}, c_ -> named_struct('n', length(c_), 'w', c_))).w")
        parts.append(word)
        return f"coalesce({', '.join(parts)})"

    def lemma(self, word_col: str) -> Column:
        """The noun lemma of the lower-case word column named ``word_col``."""
        return F.expr(self.lemma_sql(f"`{word_col}`"))


# The cleaning expressions below are emitted as Spark SQL text: a stop list or
# lexicon of thousands of words then reaches the JVM in one call, and the
# optimizer turns each membership test into a hash-set lookup.


def _stop_sql(token: str, stop_words: list[str], case_sensitive: bool) -> str:
    if not stop_words:
        return "false"
    if case_sensitive:
        return f"{token} IN ({_sql_list(sorted(set(stop_words)))})"
    return f"lower({token}) IN ({_sql_list(sorted({w.lower() for w in stop_words}))})"


def keep_word_sql(
    token: str, index: str, stop_words: list[str], case_sensitive: bool = True, drop_proper_nouns: bool = True
) -> str:
    """SQL of the keep rule for ``token`` at ``index`` in its sentence."""
    rule = (
        f"NOT {_stop_sql(token, stop_words, case_sensitive)}"
        f" AND {token} RLIKE {sql_string(ALPHANUMERIC)}"
        f" AND NOT {token} RLIKE {sql_string(DIGITS)}"
    )
    if drop_proper_nouns:
        rule += f" AND NOT ({token} RLIKE {sql_string(UPPER_START)} AND {index} > 0 AND {token} <> 'I')"
    return rule


def sentences_sql(text: str) -> str:
    return f"split(coalesce({text}, ''), {sql_string(SENTENCE_BREAK)}, -1)"


def words_sql(sentence: str) -> str:
    return f"regexp_extract_all(regexp_replace({sentence}, {sql_string(CLITIC)}, ''), {sql_string(WORD)}, 0)"


def kept_sentence_words_sql(
    sentence: str, stop_words: list[str], case_sensitive: bool = True, drop_proper_nouns: bool = True
) -> str:
    """SQL of array<string>: the kept words of one sentence, case kept."""
    keep = keep_word_sql("t_", "i_", stop_words, case_sensitive, drop_proper_nouns)
    return f"filter({words_sql(sentence)}, (t_, i_) -> {keep})"


def kept_words_sql(
    text: str, stop_words: list[str], case_sensitive: bool = True, drop_proper_nouns: bool = True
) -> str:
    """SQL of array<string>: every kept word of a text, lower-cased, in order."""
    kept = kept_sentence_words_sql("s_", stop_words, case_sensitive, drop_proper_nouns)
    return f"flatten(transform({sentences_sql(text)}, s_ -> transform({kept}, k_ -> lower(k_))))"


def kept_words(
    text_col: str, stop_words: list[str], case_sensitive: bool = True, drop_proper_nouns: bool = True
) -> Column:
    """array<string>: every kept word of the text column ``text_col``, lower-cased."""
    return F.expr(kept_words_sql(f"`{text_col}`", stop_words, case_sensitive, drop_proper_nouns))


def kept_sentence_words(
    sentence_col: str, stop_words: list[str], case_sensitive: bool = True, drop_proper_nouns: bool = True
) -> Column:
    """array<string>: the kept words of the sentence column ``sentence_col``."""
    return F.expr(kept_sentence_words_sql(f"`{sentence_col}`", stop_words, case_sensitive, drop_proper_nouns))


def clean_text(
    text_col: str,
    stop_words: list[str],
    lexicon: Lexicon,
    case_sensitive: bool = True,
    drop_proper_nouns: bool = True,
) -> Column:
    """The cleaned text of column ``text_col``: kept, lower-cased, lemmatized words
    joined by single spaces."""
    kept = kept_words_sql(f"`{text_col}`", stop_words, case_sensitive, drop_proper_nouns)
    return F.expr(f"array_join(transform({kept}, w_ -> {lexicon.lemma_sql('w_')}), ' ')")


def drop_stop_words(tokens_col: str, stop_words: list[str], case_sensitive: bool = True) -> Column:
    """array<string>: the tokens of column ``tokens_col`` that are not stop words."""
    return F.expr(f"filter(`{tokens_col}`, t_ -> NOT {_stop_sql('t_', stop_words, case_sensitive)})")


def split_tokens(text: Column) -> Column:
    """array<string>: ``text`` split on single spaces, empty tokens dropped."""
    return F.filter(F.split(text_or_empty(text), " ", -1), lambda t: t != F.lit(""))
