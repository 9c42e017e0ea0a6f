from reelpulse.functions.ids import id_value


def test_line_ends_are_no_part_of_an_id(spark):
    rows = spark.createDataFrame([("1",), ("1\n",), ("1 ",), ("\n1",), ("",), ("٣",)], "id string")
    assert [r[0] for r in rows.select(id_value(rows.id)).collect()] == [1, None, None, None, None, 3]
