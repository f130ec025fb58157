"""Comment cleaning as native Spark SQL expressions.

Every builder here takes a SQL expression (a column name in backticks, or a
larger expression) and returns a SQL expression string.  Keeping the cleaner as
SQL text lets one definition serve three callers: DataFrame jobs (through
``F.expr``), the SQL session functions ``sanitize`` / ``connect_all_string``,
and the ``SQLTransformer`` stage of a saved model, which must be able to clean
new text in a later session.  Nothing here calls back into Python per row.

Cleaning order (fixed): decode the three entities, delete literal backslash-n,
remove ``http`` addresses, collapse white space, tokenize, restore
contractions, lower-case.  Phrases are cut at punctuation tokens and n-grams
never span two phrases.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word character is a Unicode letter, a Unicode number or the underscore.
WORD = r"[\p{L}\p{N}_]"
# White space: tab through carriage return, U+001C-U+001F, U+0085 and every
# Unicode space, line or paragraph separator (no-break space included).
SPACE_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"

# The six sentence marks that stand as tokens of their own and cut phrases.
MARKS = (".", ",", "!", "?", ";", ":")
MARK_CLASS = "[.,!?;:]"

# Tokens, tried in order at each position: a run of 3+ non-space characters
# that starts and ends with a word character; a run of word characters and
# apostrophes; one sentence mark.
TOKEN_PATTERN = f"{WORD}{NON_SPACE}+{WORD}|{WORD[:-1]}']+|{MARK_CLASS}"
URL_PATTERN = f"http{NON_SPACE}+"


def sql_str(value: str) -> str:
    """Quote ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col_sql(name: str) -> str:
    """Quote a column name for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


# ---------------------------------------------------------------- string steps


def decode_entities_sql(x: str) -> str:
    """``&lt;`` then ``&gt;`` then ``&amp;``, one level deep; nothing else."""
    return f"replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"


def delete_backslash_n_sql(x: str) -> str:
    """Delete the two characters backslash and ``n``; neighbours fuse."""
    return f"replace({x}, {sql_str(chr(92) + 'n')}, '')"


def strip_urls_sql(x: str) -> str:
    """Delete ``http`` (lower-case) and the longest non-space run after it."""
    return f"regexp_replace({x}, {sql_str(URL_PATTERN)}, '')"


def collapse_whitespace_sql(x: str) -> str:
    """Runs of Unicode white space become one space; no space at the ends."""
    return f"trim(regexp_replace({x}, {sql_str(SPACE + '+')}, ' '))"


def normalize_whitespace_sql(x: str) -> str:
    """Delete literal backslash-n, then collapse white space."""
    return collapse_whitespace_sql(delete_backslash_n_sql(x))


def clean_text_sql(x: str) -> str:
    """The text the tokenizer sees."""
    return collapse_whitespace_sql(strip_urls_sql(delete_backslash_n_sql(decode_entities_sql(x))))


def tokenize_sql(x: str) -> str:
    """All tokens of already-cleaned text, in order (group 0 of each match)."""
    return f"regexp_extract_all({x}, {sql_str(TOKEN_PATTERN)}, 0)"


# ---------------------------------------------------------------- token steps


class MapLiteral(str):
    """SQL text of a literal map, with its keys."""

    keys: tuple[str, ...] = ()


def contraction_map_sql(spellings: Iterable[str]) -> MapLiteral:
    """A literal map from apostrophe-free, lower-case keys to spellings.

    Keys that collide keep the smallest spelling, so the map does not depend
    on the order the spellings arrive in.
    """
    mapping: dict[str, str] = {}
    for spelling in sorted({s for s in spellings if s is not None}):
        key = spelling.replace("'", "").lower()
        if key and key not in mapping:
            mapping[key] = spelling
    if not mapping:
        return MapLiteral("map()")
    pairs = ", ".join(f"{sql_str(k)}, {sql_str(v)}" for k, v in sorted(mapping.items()))
    literal = MapLiteral(f"map({pairs})")
    literal.keys = tuple(sorted(mapping))
    return literal


def contraction_map_from_table(spellings: DataFrame, column: str = "spelling") -> MapLiteral:
    """Read a dictionary table of correct spellings into a literal map.

    The table lists the contractions of a language, whatever the size of the
    corpus; all of it goes into the plan.
    """
    rows = (
        spellings.select(F.col(column).alias("s"))
        .where(F.col("s").isNotNull())
        .distinct()
        .collect()
    )
    return contraction_map_sql(r["s"] for r in rows)


def normalize_contractions_sql(tokens: str, mapping: str) -> str:
    """Drop ASCII apostrophes, restore dictionary spellings, drop empty tokens."""
    bare = f"replace(ct_tok, {sql_str(chr(39))}, '')"
    return (
        f"filter(transform({tokens}, ct_tok -> coalesce("
        f"try_element_at({mapping}, lower({bare})), {bare})), ct_out -> ct_out != '')"
    )


def lower_tokens_sql(tokens: str) -> str:
    """Each token lower-cased by the Unicode default mapping."""
    return f"transform({tokens}, lw_tok -> lower(lw_tok))"


def parsed_sql(lower_tokens: str) -> str:
    """Tokens joined by single spaces; no tokens give an empty string."""
    return f"array_join({lower_tokens}, ' ')"


def unigrams_sql(lower_tokens: str) -> str:
    """Tokens that are not exactly one of the six sentence marks."""
    marks = ", ".join(sql_str(m) for m in MARKS)
    return f"filter({lower_tokens}, ug_tok -> NOT ug_tok IN ({marks}))"


def is_boundary_sql(tok: str) -> str:
    """A token with a sentence mark that does not start and end with a-z."""
    return (
        f"(NOT ({tok} >= 'a' AND {tok} < '{{' AND substr({tok}, -1, 1) BETWEEN 'a' AND 'z') "
        f"AND {tok} rlike {sql_str(MARK_CLASS)})"
    )


def phrase_marked_sql(lower_tokens: str) -> str:
    """Tokens with every phrase boundary replaced by NULL."""
    return f"transform({lower_tokens}, bd_tok -> IF({is_boundary_sql('bd_tok')}, NULL, bd_tok))"


def _tail(arr: str, skip: int) -> str:
    return f"slice({arr}, {skip + 1}, greatest(size({arr}) - {skip}, 0))"


def pairs_sql(marked: str) -> str:
    """Adjacent pairs joined by ``_``; NULL where either side is a boundary or past the end."""
    return f"zip_with({marked}, {_tail(marked, 1)}, (pr_a, pr_b) -> concat(pr_a, '_', pr_b))"


def bigrams_from_pairs_sql(pairs: str) -> str:
    """The non-NULL entries of a pair array: the bigrams."""
    return f"filter({pairs}, bg_t -> bg_t IS NOT NULL)"


def trigrams_from_pairs_sql(pairs: str, marked: str) -> str:
    """Triples: each pair extended by the token two places on; reuses the pair array."""
    triples = f"zip_with({pairs}, {_tail(marked, 2)}, (tg_ab, tg_c) -> concat(tg_ab, '_', tg_c))"
    return f"filter({triples}, tg_t -> tg_t IS NOT NULL)"


def bigrams_sql(marked: str) -> str:
    """Adjacent pairs within phrases; pairs touching a boundary are NULL and dropped."""
    return bigrams_from_pairs_sql(pairs_sql(marked))


def trigrams_sql(marked: str) -> str:
    """Adjacent triples within phrases; triples touching a boundary are dropped."""
    return trigrams_from_pairs_sql(pairs_sql(marked), marked)


def phrases_sql(lower_tokens: str) -> str:
    """The non-empty phrases, each an array of tokens, in text order.

    Tokens never hold white space, so boundaries become line breaks in a
    space-joined string that is split back into phrases and tokens.
    """
    joined = f"array_join(transform({lower_tokens}, ph_tok -> IF({is_boundary_sql('ph_tok')}, char(10), ph_tok)), ' ')"
    parts = f"filter(split({joined}, {sql_str(' ?' + chr(92) + 'n ?')}), ph_p -> ph_p != '')"
    return f"transform({parts}, ph_q -> split(ph_q, ' '))"


def terms_sql(unigrams: str, bigrams: str, trigrams: str) -> str:
    """Unigrams, then bigrams, then trigrams, as one array."""
    return f"concat({unigrams}, {bigrams}, {trigrams})"


def lower_normalized_sql(tokens: str, mapping: str) -> str:
    """Tokens to lower-cased, contraction-normalised tokens.

    Equal to lower-casing the output of ``normalize_contractions_sql`` (the
    dictionary's spellings are lower-case), but each token is stripped and
    lower-cased once, and the map, which Spark searches key by key, is
    consulted only for tokens found in the set of its keys.
    """
    bare = f"transform({tokens}, ln_tok -> lower(replace(ln_tok, {sql_str(chr(39))}, '')))"
    keys = getattr(mapping, "keys", ())
    looked_up = bare
    if keys:
        known = ", ".join(map(sql_str, keys))
        looked_up = f"transform({bare}, ln_b -> IF(ln_b IN ({known}), lower(try_element_at({mapping}, ln_b)), ln_b))"
    return f"filter({looked_up}, ln_out -> ln_out != '')"


def lower_normalized_tokens_sql(text: str, mapping: str) -> str:
    """Text to lower-cased, contraction-normalised tokens in one expression."""
    return lower_normalized_sql(tokenize_sql(clean_text_sql(text)), mapping)


def forms_struct_sql(text: str, mapping: str) -> str:
    """All four forms as one struct; the token array is computed once.

    Wrapping a value in a one-element array and mapping over it binds it to a
    lambda variable, so later steps reuse it instead of re-running the regex.
    """
    lt = lower_normalized_tokens_sql(text, mapping)
    inner = (
        f"named_struct('parsed', {parsed_sql('fs_lt')}, 'unigrams', {unigrams_sql('fs_lt')}, "
        f"'bigrams', {bigrams_from_pairs_sql('fs_p')}, 'trigrams', {trigrams_from_pairs_sql('fs_p', 'fs_m')})"
    )
    with_pairs = f"transform(array({pairs_sql('fs_m')}), fs_p -> {inner})[0]"
    bound = f"transform(array({phrase_marked_sql('fs_lt')}), fs_m -> {with_pairs})[0]"
    return f"IF({text} IS NULL, NULL, transform(array({lt}), fs_lt -> {bound})[0])"


# ---------------------------------------------------------------- DataFrame steps


def add_clean_forms(
    df: DataFrame,
    text_col: str,
    mapping: str,
    forms: Iterable[str] = ("parsed", "unigrams", "bigrams", "trigrams"),
) -> DataFrame:
    """Add the requested cleaned forms of ``text_col`` as columns.

    Work is staged in projections so the tokenizer and the dictionary lookup
    run once per row; the optimizer keeps a multiply-used array in its own
    projection instead of inlining it.  Supported forms: ``clean``,
    ``tokens`` (case kept), ``lower_tokens``, ``parsed``, ``unigrams``,
    ``bigrams``, ``trigrams``, ``phrases``, ``terms``.
    """
    wanted = list(forms)
    keep = [c for c in df.columns]
    x = col_sql(text_col)
    if "tokens" in wanted:
        staged = df.withColumn("__tokens", F.expr(normalize_contractions_sql(tokenize_sql(clean_text_sql(x)), mapping)))
        staged = staged.withColumn("__lt", F.expr(lower_tokens_sql("`__tokens`")))
    else:
        staged = df.withColumn("__lt", F.expr(lower_normalized_tokens_sql(x, mapping)))
    needs_marked = any(f in wanted for f in ("bigrams", "trigrams", "terms"))
    if needs_marked:
        staged = staged.withColumn("__m", F.expr(phrase_marked_sql("`__lt`")))
        staged = staged.withColumn("__p", F.expr(pairs_sql("`__m`")))
    exprs: dict[str, Column] = {}
    for form in wanted:
        if form == "clean":
            exprs[form] = F.expr(clean_text_sql(x))
        elif form == "tokens":
            exprs[form] = F.col("__tokens")
        elif form == "lower_tokens":
            exprs[form] = F.col("__lt")
        elif form == "parsed":
            exprs[form] = F.expr(parsed_sql("`__lt`"))
        elif form == "unigrams":
            exprs[form] = F.expr(unigrams_sql("`__lt`"))
        elif form == "bigrams":
            exprs[form] = F.expr(bigrams_from_pairs_sql("`__p`"))
        elif form == "trigrams":
            exprs[form] = F.expr(trigrams_from_pairs_sql("`__p`", "`__m`"))
        elif form == "phrases":
            exprs[form] = F.expr(phrases_sql("`__lt`"))
        elif form == "terms":
            exprs[form] = F.expr(
                terms_sql(
                    unigrams_sql("`__lt`"), bigrams_from_pairs_sql("`__p`"), trigrams_from_pairs_sql("`__p`", "`__m`")
                )
            )
        else:
            raise ValueError(f"unknown text form: {form}")
    return staged.select(*[F.col(c) for c in keep], *[e.alias(n) for n, e in exprs.items()])


def terms_from_text_sql(text: str, mapping: str) -> str:
    """Text straight to its feature terms, tokenizing once (see ``forms_struct_sql``)."""
    lt = lower_normalized_tokens_sql(text, mapping)
    inner = (
        f"concat({unigrams_sql('tt_lt')}, {bigrams_from_pairs_sql('tt_p')}, "
        f"{trigrams_from_pairs_sql('tt_p', 'tt_m')})"
    )
    with_pairs = f"transform(array({pairs_sql('tt_m')}), tt_p -> {inner})[0]"
    bound = f"transform(array({phrase_marked_sql('tt_lt')}), tt_m -> {with_pairs})[0]"
    return f"IF({text} IS NULL, NULL, transform(array({lt}), tt_lt -> {bound})[0])"
