import corpus_pipeline


def test_copies_with_blank_lines_go_once_all_their_lines_are_repeats(spark, documents):
    text = "The mill stands by the river.\n\nIt has ground corn for two hundred years.\n\n\t\nVisitors are welcome in summer."
    docs = documents([text, text, text.replace("\n", "\r\n"), " \n\n ", None, text + "\n\nThe bakery next door sells its flour."])
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert set(left) == {0, 3, 4, 5} and left[0] == text and left[5].strip() == "The bakery next door sells its flour."
