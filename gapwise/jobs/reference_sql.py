"""Brute-force DuckDB SQL stating what the jobs return, used to test them.

The SQL runs over the Parquet tables registered as views under their own names. It follows
the definitions row by row (every subject tokenized on its own, every token looked up, every
n-gram counted), with none of the Spark plans' shortcuts, so agreement is evidence that the
shortcuts are exact. DuckDB lowercases ``İ`` to a plain ``i``; the SQL first spells it as
``i`` plus a combining dot, which is what Unicode default lowercasing gives.
"""

from __future__ import annotations

from gapwise.params import DEFAULT, ModelParams

# Unicode default lowercasing of U+0130 is "i" followed by U+0307.
DOTTED_CAPITAL_I = "İ"
DOTTED_SMALL_I = "i̇"


def lowered_sql(col: str) -> str:
    return f"lower(replace({col}, '{DOTTED_CAPITAL_I}', '{DOTTED_SMALL_I}'))"


def stripped_sql(col: str) -> str:
    return f"replace({lowered_sql(col)}, '{{{{dynamic}}}}', '')"


def scrubbed_sql(col: str) -> str:
    return rf"regexp_replace({stripped_sql(col)}, '[^\w.?!$ ]+', ' ', 'g')"


def cleaned_sql(col: str) -> str:
    return rf"regexp_replace({scrubbed_sql(col)}, '([.?!])', ' \1', 'g')"


def tokens_sql(col: str) -> str:
    c = cleaned_sql(col)
    return (
        f"CASE WHEN length({c}) > 0 AND length(rtrim({c}, ' ')) = 0 THEN []::VARCHAR[] "
        f"ELSE string_split_regex(rtrim({c}, ' '), ' +') END"
    )


def java_double_sql(p: str) -> str:
    """A double as Java prints it: shortest digits, ``E`` notation below 0.001."""
    return (
        f"CASE WHEN {p} >= 1e-3 THEN {p}::VARCHAR "
        rf"WHEN {p} >= 1e-4 THEN regexp_replace(regexp_replace({p}::VARCHAR, '^0\.000(\d)(\d*)$', '\1.\2E-4'), '\.E', '.0E') "
        rf"ELSE regexp_replace(regexp_replace({p}::VARCHAR, '^(\d)\.?(\d*)e-0?(\d+)$', '\1.\2E-\3'), '\.E', '.0E') END"
    )


def _list(token: str, times: int) -> str:
    return "[" + ", ".join([f"'{token}'"] * times) + "]::VARCHAR[]"


def model_ctes(
    params: ModelParams = DEFAULT,
    where: str = "TRUE",
    key: str = "NULL::VARCHAR",
    table: str = "subject_lines",
    carry: str = "account_id, (sent_at AT TIME ZONE 'UTC') AS sent_utc",
) -> str:
    """CTEs ``kept, tok_counts, candidates, vocab, vsize, grams, filler, totals, scored,
    ranked, hints`` for one model per value of ``key`` over the rows matching ``where``."""
    n, off = params.n, params.mask_offset
    q = [f"q{i}" for i in range(n)]
    masked = " || ' ' || ".join("'#'" if i == off else c for i, c in enumerate(q))
    markers = ", ".join(f"'{m}'" for m in params.markers)
    return f"""
kept AS (
  SELECT row_number() OVER () AS rid, * FROM (
    SELECT {key} AS g, line_id, {carry}, {tokens_sql('subject')} AS tokens
    FROM {table} WHERE subject IS NOT NULL AND ({where})
  ) WHERE len(tokens) >= {params.min_tokens}
),
tok_counts AS (
  SELECT g, t AS token, count(*)::BIGINT AS count FROM (SELECT g, unnest(tokens) AS t FROM kept) GROUP BY g, t
),
candidates AS (
  SELECT * FROM tok_counts
  WHERE regexp_full_match(token, '[a-zA-Z.?!]+') AND count >= {params.min_term_freq}
),
vocab AS (
  SELECT g, token, count FROM (
    SELECT *, row_number() OVER (PARTITION BY g ORDER BY count DESC, token) AS rn FROM candidates
  ) WHERE rn <= {params.max_vocab_size}
),
vsize AS (SELECT g, count(*)::BIGINT AS v FROM vocab GROUP BY g),
pos AS (SELECT rid, g, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS i FROM kept),
mapped AS (
  SELECT p.rid, p.g, p.i, CASE WHEN v.token IS NULL THEN '{params.unk}' ELSE p.t END AS m
  FROM pos p LEFT JOIN vocab v ON v.token = p.t AND v.g IS NOT DISTINCT FROM p.g
),
padded AS (
  SELECT rid, g, {_list(params.sos, params.num_start)} || list(m ORDER BY i) || {_list(params.eos, params.num_end)} AS p
  FROM mapped GROUP BY rid, g
),
grams AS (
  SELECT rid, g, {", ".join(f"p[j + {i}] AS {c}" for i, c in enumerate(q))}
  FROM (SELECT rid, g, p, unnest(range(1, len(p) - {n} + 2)) AS j FROM padded)
),
filler AS (
  SELECT g, {" || ' ' || ".join(q)} AS ngram, {masked} AS masked_ngram, {q[off]} AS word,
         count(*)::BIGINT AS numerator
  FROM grams GROUP BY ALL
),
totals AS (SELECT g, masked_ngram, sum(numerator)::BIGINT AS denominator FROM filler GROUP BY g, masked_ngram),
scored AS (
  SELECT f.g, f.ngram, f.masked_ngram, f.word, f.numerator, t.denominator,
         (f.numerator::DOUBLE + {float(params.k)!r}::DOUBLE)
           / (t.denominator::DOUBLE + {float(params.k)!r}::DOUBLE * vs.v::DOUBLE) AS probability
  FROM filler f JOIN totals t ON t.masked_ngram = f.masked_ngram AND t.g IS NOT DISTINCT FROM f.g
  JOIN vsize vs ON vs.g IS NOT DISTINCT FROM f.g
),
ranked AS (
  SELECT * FROM (
    SELECT g, masked_ngram, word, probability, numerator, denominator,
           row_number() OVER (PARTITION BY g, masked_ngram ORDER BY probability DESC, word) AS rank
    FROM scored WHERE word NOT IN ({markers})
  ) WHERE rank <= {params.num_hints}
),
hints AS (
  SELECT g, masked_ngram, string_agg(word || ':' || ({java_double_sql('probability')}), ', ' ORDER BY rank) AS hint_words
  FROM ranked GROUP BY g, masked_ngram
)"""


def drafts_ctes(params: ModelParams = DEFAULT) -> str:
    """CTEs ``dgrams, pred, dmapped, report`` scoring every draft against ``vocab`` and ``hints``
    of :func:`model_ctes` (which must come first)."""
    n, off = params.n, params.mask_offset
    extras = ", ".join(f"'{t}'" for t in params.prediction_extras)
    pattern = " ".join([r"(\S+)"] * n)
    return rf""",
dk AS (
  SELECT draft_id, revision, tokens FROM (
    SELECT draft_id, revision, {tokens_sql('subject')} AS tokens
    FROM (SELECT DISTINCT draft_id, revision, subject FROM draft_subjects WHERE subject IS NOT NULL)
  ) WHERE len(tokens) >= {params.min_tokens}
),
dpad AS (
  SELECT draft_id, revision, {_list(params.sos, params.num_start)} || tokens || {_list(params.eos, params.num_end)} AS p FROM dk
),
dgrams AS (
  SELECT DISTINCT draft_id, revision, array_to_string(p[j:j + {n - 1}], ' ') AS orig_ngram
  FROM (SELECT draft_id, revision, p, unnest(range(1, len(p) - {n} + 2)) AS j FROM dpad)
),
pred AS (SELECT token FROM vocab UNION SELECT unnest([{extras}]) AS token),
dparts AS (
  SELECT draft_id, revision, orig_ngram, string_split_regex(rtrim(orig_ngram, ' '), ' +') AS parts FROM dgrams
),
dpos AS (
  SELECT draft_id, revision, orig_ngram, unnest(parts) AS t, generate_subscripts(parts, 1) AS i FROM dparts
),
dmap AS (
  SELECT d.draft_id, d.revision, d.orig_ngram,
         list(CASE WHEN pr.token IS NULL THEN '{params.unk}' ELSE d.t END ORDER BY d.i) AS m
  FROM dpos d LEFT JOIN pred pr ON pr.token = d.t
  GROUP BY d.draft_id, d.revision, d.orig_ngram
),
dmapped AS (
  SELECT draft_id, revision, orig_ngram,
         regexp_extract(orig_ngram, '{pattern}', {params.mask_index}) AS orig_word,
         array_to_string(m, ' ') AS replaced_ngram,
         CASE WHEN len(m) = {n}
              THEN array_to_string(list_transform(m, lambda x, i: CASE WHEN i = {off + 1} THEN '#' ELSE x END), ' ')
              ELSE array_to_string(m, ' ') END AS masked_ngram,
         m
  FROM dmap
),
report AS (
  SELECT d.draft_id, d.revision, d.orig_ngram, d.masked_ngram, d.orig_word,
         coalesce(h.hint_words, 'n/a') AS hint_words, d.replaced_ngram, h.hint_words AS raw_hints, d.m
  FROM dmapped d LEFT JOIN hints h ON h.masked_ngram = d.masked_ngram
)"""


def with_model(select: str, params: ModelParams = DEFAULT, **kw) -> str:
    return f"WITH {model_ctes(params, **kw)}\n{select}"


def with_report(select: str, params: ModelParams = DEFAULT) -> str:
    return f"WITH {model_ctes(params)}{drafts_ctes(params)}\n{select}"


# Spark and DuckDB agree on UTC instants; DuckDB reads the tables' timestamps as TIMESTAMPTZ.
def utc_before(col: str, iso_date: str) -> str:
    return f"{col} < TIMESTAMPTZ '{iso_date} 00:00:00+00'"


def held_out_ctes(where: str) -> str:
    """Occurrences ``hgrams(masked_ngram, word)`` of the rows matching ``where``, mapped with
    the ``vocab`` of :func:`model_ctes` (one row per occurrence)."""
    return f""",
hk AS (
  SELECT row_number() OVER () AS hrid, tokens FROM (
    SELECT {tokens_sql('subject')} AS tokens FROM subject_lines WHERE subject IS NOT NULL AND ({where})
  ) WHERE len(tokens) >= 3
),
hpos AS (SELECT hrid, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS i FROM hk),
hmap AS (
  SELECT h.hrid, h.i, CASE WHEN v.token IS NULL THEN '<unk>' ELSE h.t END AS m
  FROM hpos h LEFT JOIN vocab v ON v.token = h.t
),
hpad AS (SELECT hrid, ['<sos>'] || list(m ORDER BY i) || ['<eos>'] AS p FROM hmap GROUP BY hrid),
hgrams AS (
  SELECT p[j] || ' # ' || p[j + 2] AS masked_ngram, p[j + 1] AS word, p[j] || ' ' || p[j + 1] || ' ' || p[j + 2] AS ngram
  FROM (SELECT p, unnest(range(1, len(p) - 1)) AS j FROM hpad)
)"""
