from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lathe.operators.encoding import category_dictionary, fit_category_encoder, fit_indexer, one_hot_arrays


def test_dictionary_orders_by_count_then_code_point(spark):
    values = ["M"] * 3 + ["F"] * 3 + ["m"] + ["M "] + [" F"] + [None] * 2
    df = spark.createDataFrame([(v,) for v in values], "g string")
    d = category_dictionary(df, ["g"]).orderBy("category_index").collect()
    assert [(r.value, r.rows, r.category_index) for r in d] == [
        ("F", 3, 0.0), ("M", 3, 1.0), (" F", 1, 2.0), ("M ", 1, 3.0), ("m", 1, 4.0)
    ]
    indexer = fit_indexer(df.where(F.col("g").isNotNull()), ["g"])
    assert indexer.labelsArray[0] == [r.value for r in d]


def test_numeric_codes_break_ties_as_text(spark):
    df = spark.createDataFrame([(c,) for c in [1, 12, 6, 3, 1, 12, 6, 3]], "c int")
    d = category_dictionary(df, ["c"]).orderBy("category_index").collect()
    assert [r.value for r in d] == [1, 12, 3, 6]


def test_one_hot_drops_last_level(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "id int, g string")
    out, labels = one_hot_arrays(df, ["g"])
    got = {r.id: r.g_vector for r in out.collect()}
    assert labels["g"] == ["a", "b", "c"]
    assert got == {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [0.0, 0.0]}


def test_one_level_column_gives_empty_vectors(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "id int, g string")
    out, _ = one_hot_arrays(df, ["g"])
    assert [r.g_vector for r in out.collect()] == [[], []]


def test_encoder_maps_unseen_level_to_zeros(spark):
    train = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "g string")
    enc = fit_category_encoder(train, ["g"])
    assert enc.indicator_names() == ["g=a", "g=b"]
    test = spark.createDataFrame([("a",), ("c",), ("zzz",)], "g string")
    got = [r[0] for r in enc.model.transform(test).select(vector_to_array("g_vec")).collect()]
    assert got == [[1.0, 0.0], [0.0, 0.0], [0.0, 0.0]]
