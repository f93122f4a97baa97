"""Small document tables with awkward rows. All texts are made up for the tests."""

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "size string, score string, word string, n string, id string, node string, position string, "
    "_hash string, _cell string, _id string, hash string, cell string, copies string"
)
EXTRA = ("own",) * 13  # columns whose names operators use themselves


def documents(spark, rows):
    """Documents from ``(doc_id, text, source)`` with extra columns of clashing names."""
    data = [(i, t, "en", s, None if t is None else len(t), *EXTRA) for i, t, s in rows]
    return spark.createDataFrame(data, SCHEMA)


def awkward(spark):
    """Missing and empty texts, ids and sources, a repeated row, copies and a very long text."""
    long_text = " ".join(f"w{i % 997}x{i % 13}" for i in range(60_000))
    plain = "the quick brown fox jumps over the lazy dog and runs into the dark wood again"
    rows = [
        (1, plain, "a"), (2, plain, "a"), (3, plain.upper(), "b"), (4, None, "b"), (5, "", None),
        (6, " \n\t ", "a"), (7, long_text, "c"), (8, "one", "c"), (None, "no id here", "a"),
        (9, "twice the same row", "b"), (9, "twice the same row", "b"), (10, "größer als 東京 \x00", "c"),
    ]
    return documents(spark, rows)
