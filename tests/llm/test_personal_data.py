"""Spans of personal data; every address, number and token here is made up for the test."""

from ludostat.llm.personal_data import find_personal_data, personal_data_summary


def spans(frame):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in frame.collect()}


def test_base_spans_and_their_places(make_docs):
    got = spans(find_personal_data(make_docs(
        "é a.b@c.org, 10.0.0.256 10.0.0.25", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
        "call +7 (499) 555-6503 now", "a@b.com_x@y.z 1.2.3.4.5.6.7.8", None, "", "x@y 1.2.3 +12")))
    assert got[1] == [("email", 2, 11), ("ip", 24, 33)]
    assert got[2] == [("card", 4, 23)]  # the second number fails its check digit
    assert got[3] == [("phone", 5, 22)]
    assert got[4] == [("email", 0, 7), ("email", 7, 13), ("ip", 14, 21), ("ip", 22, 29)]
    assert got[5] == got[6] == got[7] == []


def test_secrets_are_added_and_long_runs_are_quick(make_docs):
    token = "ab12" * 10
    rows = [f'token = "{token}"'] * 5 + ["a" * 100_000 + " " + "1" * 50_000 + "@"]
    got = personal_data_summary(make_docs(*rows)).orderBy("doc_id").collect()
    assert got[0].spans == "secret:9:49" and got[0].n_email == 0
    assert got[5].spans == ""
    assert personal_data_summary(make_docs()).count() == 0


def test_local_phones_and_addresses_need_more_than_their_form(make_docs):
    rows = ["Call (017) 555-7713 now", "tel. 030 12345678", "She lives at 12 Old Mill Road today", "Vive en Calle Mayor, 7"] * 10
    rows += ["+7 (499) 555-6503", "4111 1111 1111 1111", "2019 2020 2021", "from 2020-1234-5678 on", "in 2012 Wall Street fell"]
    got = spans(find_personal_data(make_docs(*rows)))
    assert got[1] == [("local_phone", 5, 19)] and got[2] == [("local_phone", 5, 17)]
    assert got[3] == [("address", 13, 29)] and got[4] == [("address", 8, 22)]
    assert got[41] == [("phone", 0, 17)] and got[42] == [("card", 0, 19)]
    assert got[43] == got[44] == got[45] == []
