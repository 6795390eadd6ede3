"""Line rules against hand-made documents and a word-by-word recount."""
import random
import re

from tillroll.llm import line_cleaning

PROSE = "The river rose in the night, and by morning the lower fields were under water again."


def recount(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_counts_match_a_recount(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\x0b ", "one", "é ü\x85x\xa0y"] + [
        "".join(draw.choice(["a", "bb", "é", "#"]) + draw.choice([" ", "\n", "  ", "\t"]) for _ in range(draw.randrange(60)))
        for _ in range(200)] + [PROSE * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in line_cleaning.quality_report(docs).collect():
        expected = recount(texts[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.kept and row.base_failed)


def test_failing_lines_go_and_poor_documents_with_them(spark):
    other = "Nobody had expected so much rain this early, and the bridge was closed until the evening."
    menu = "Home | News | Sport | Weather | About | Contact"
    texts = {1: f"{PROSE}\n{other}", 2: f"{menu}\n{PROSE}\n\n{other}\nAll rights reserved 2020",
             3: "\n".join([menu] * 1 + [f"Item{i} | Price{i} | Stock{i}" for i in range(12)] + [PROSE]),
             4: PROSE + "\n" + "pay### now$$$ " * 20, 5: None, 6: "word " * 200}
    docs = spark.createDataFrame([(k, v, "kept") for k, v in texts.items()], "doc_id long, text string, cleaned string")
    report = {row.doc_id: row for row in line_cleaning.quality_report(docs).collect()}
    assert {k: row.kept for k, row in report.items()} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
    kept = {row.doc_id: row for row in line_cleaning.clean_documents(docs).collect()}
    assert set(kept) == {1, 2}
    assert kept[1].text == texts[1] and kept[2].text == f"{PROSE}\n\n{other}" and kept[2].cleaned == "kept"
    assert line_cleaning.clean_documents(docs.limit(0)).count() == 0


def test_long_lines_may_mention_a_notice():
    article = " ".join(f"{PROSE} That was day {day}." for day in range(20))
    assert not line_cleaning.line_fails(f"{article} The mayor read out the privacy policy. {article}".encode())
    assert line_cleaning.line_fails(b"Read our privacy policy.")
    notices = "We use cookies to show you this page, as our cookie policy and our terms of use explain at length. "
    assert line_cleaning.line_fails((notices * 5).encode())


def test_punctuation_of_any_script_counts():
    for word, mark in (("ሰላም", "።"), ("မြန်မာ", "။"), ("शब्द", "।"), ("كلمة", "؟"), ("word", ".")):
        assert line_cleaning.line_fails(f"{word} ".encode() * 40)
        assert not line_cleaning.line_fails((f"{word} " * 40 + mark).encode())
    assert line_cleaning.line_fails("word word word word • ".encode() * 10)


def test_notices_of_any_language_are_learned(spark):
    draw = random.Random(8)

    def sentence():
        return " ".join("".join(draw.choice(["ba", "ke", "li", "mo", "nu"]) for _ in range(3)) for _ in range(9)) + "."

    notice, heading, shared = "Alle Angaben ohne Gewähr, Stand {}.", "Einleitung", sentence()
    texts = [f"{sentence()} {sentence()}\n{heading}\n{sentence()}\n{notice.format(1990 + i)}" for i in range(30)]
    original = [sentence() for _ in range(30)]
    copies = ["\n".join([*original[:i], sentence(), *original[i + 1:]]) for i in range(30)]  # edited copies
    exact = [f"{shared}\n{original[0]}"] * 50
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *copies, *exact, None, ""])], "doc_id long, text string")
    notices = line_cleaning.learn_notices(docs)
    assert notices == {line_cleaning.digest_of(b"alle angaben ohne gew\xc3\xa4hr, stand 0000.")}
    report = line_cleaning.quality_report(docs, notices=notices).where("doc_id < 80").collect()
    for row in report:
        text = (texts + copies + exact)[row.doc_id]
        assert row.cleaned == (text.rsplit("\n", 1)[0] if row.doc_id < 30 else text)
        assert row.kept_part == 1
    only = line_cleaning.clean("\n".join([notice.format(2001)] * 9).encode(), notices)
    assert only == (b"", 0, 0)
    assert line_cleaning.learn_notices(docs.limit(0)) == frozenset()


def test_notices_do_not_depend_on_other_texts(spark):
    """A line in 25 texts is a notice on its own and beside 600,000 other lines (all made up for the test)."""
    texts = spark.range(25).selectExpr(
        "concat(translate(md5(cast(id as string)), '0123456789', 'ghijklmnop'), '\\nAlle Angaben ohne Gewähr') as text")
    others = spark.range(600).selectExpr("array_join(transform(sequence(1, 1000), i -> md5(concat(id, '-', i))), '\\n') as text")
    alone = line_cleaning.learn_notices(texts)
    assert alone == {line_cleaning.digest_of("alle angaben ohne gewähr".encode())}
    assert line_cleaning.learn_notices(texts.union(others)) == alone
