from callscope.operators.lookups import lookup


def test_frequent_rare_and_missing_keys_find_their_row(spark):
    keys = [None] * 3000 + ["many"] * 3000 + [f"k{i}" for i in range(2000)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, name string")
    values = rows.groupBy("name").agg({"id": "min", "*": "count"}).toDF("name", "n", "first")
    values = values.select("name", "first", "n")
    got = lookup(rows, values, "name", "n")
    assert got.columns == ["id", "name", "first"]
    first = {}
    for i, k in enumerate(keys):
        first.setdefault(k, i)
    assert sorted((r.id, r.first) for r in got.collect()) == [(i, first[k]) for i, k in enumerate(keys)]
    assert lookup(rows.limit(0), values.limit(0), "name", "n").count() == 0
