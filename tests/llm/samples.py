"""Small synthetic corpora for the tests."""

import random

DOCUMENT_COLUMNS = "doc_id long, text string"

SYLLABLES = {
    "en": "th he in er an re on ing ed st ble ly wh".split(),
    "de": "sch ung ein keit ver ü ach ie ß tz ge lich".split(),
    "fr": "eau ou é ment que ier elle aux è ç oi tre".split(),
    "ru": "ст но ов при ени ать ско ый же ло ва".split(),
}
# Null and duplicate ids, plus null, empty, whitespace-only, duplicate and non-ASCII texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (None, "a row without an id, which still has quite a number of words in it"),
    (None, "a row without an id, which still has quite a number of words in it"),
    (903, "a row that was loaded twice over, and is long enough to count as a repeat"),
    (903, "a row that was loaded twice over, and is long enough to count as a repeat"),
    (903, "another text under the same id"),
    (-5, "\0 ÿ 日本語 🙂 e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}end"),
]
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row key digest content rank order score hits contaminated languages salt kept".split(),
    *("a.b", "`"),
]


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    return " ".join(words(rng, num_words, language))


def create_corpus_df(spark, rows, schema: str = DOCUMENT_COLUMNS):
    return spark.createDataFrame(list(rows), schema)


def with_conflicting_columns(df):
    escaped = (name.replace("`", "``") for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr(
        "*", *(f"map('own', {n}) AS `{name}`" for n, name in enumerate(escaped))
    )
