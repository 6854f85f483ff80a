import pytest

LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """A folder with made-up documents and embeddings: nulls, empty and long texts, ties, repeated rows, more columns."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [(1, LONG), (1, LONG), (2, None), (3, ""), (4, " \n "), (5, LONG + "\nand more"), (6, "x" * 5_000),
             (7, "Büro № 5 漢字 😀 don't"), (8, "colour colour colour colour colour colour color color color colours"),
             (9, "Colour COLOR ÉCOLE École école écoles écolé"), (10, "a b\n\n c  \t")]
    (spark.createDataFrame([(i, t, None, "made up", 7) for i, t in texts],
                           "doc_id long, text string, lang string, source string, n int")
     .repartition(3).write.parquet(f"{folder}/documents.parquet"))
    vectors = [(i, [float((i * k) % 7 - 3) / 8 for k in (1, 2, 3)]) for i in range(1, 30)]
    vectors += [(1, vectors[0][1]), (50, None), (51, [1.0, None, 0.0]), (52, [float("nan"), 0.0, 0.0]),
                (53, [float("inf"), 0.0, 0.0]), (54, [0.0, 0.0, 0.0])]
    (spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, deviation int")
     .repartition(3).write.parquet(f"{folder}/embeddings.parquet"))
    return folder
