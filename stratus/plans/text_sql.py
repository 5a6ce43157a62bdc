"""Reference SQL (DuckDB dialect) for the text queries, over a view named ``text_lines``."""

# The 29 token separators: Unicode White_Space plus U+001C-U+001F (RE2 syntax).
WHITESPACE_RE2 = (
    r"[\x{0009}-\x{000D}\x{0020}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

_TOKEN_LISTS = f"""
SELECT line_id, list_filter(regexp_split_to_array(value, '{WHITESPACE_RE2}'), lambda x: x <> '') AS toks
FROM text_lines
"""

TOKENS_SQL = f"""
SELECT line_id, unnest(range(len(toks)))::INTEGER AS position, unnest(toks) AS token
FROM ({_TOKEN_LISTS}) t
"""

WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS cnt FROM ({TOKENS_SQL}) t GROUP BY 1"

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS rank, word, cnt
FROM ({WORD_COUNTS_SQL}) w ORDER BY cnt DESC, word LIMIT 10
"""
