import random
import re
import textwrap
from collections import Counter

from revsieve.llm.quotations import link_quotations

# Made-up mail: replies quote what they answer, in part with nested levels.
MAIL = [
    (1, 0, "a", "When does the ferry leave?\nAnd from which pier?"),
    (1, 1, "b", "> When does the  ferry leave?\nAt nine.\n> And from which pier?\nThe north one."),
    (1, 2, "a", "> At nine.\n> > When does the ferry leave?\n> The north one.\nThank you, that helps a lot!"),
    (1, 3, "c", ">When does the ferry leave?\nAlso at ten."),
    (1, 4, "d", "> nobody wrote this\nHm."),
    (2, 0, "e", "> thank YOU, that\n> helps a lot!\nFrom another list."),
    (2, 1, "e", None),
    (2, 2, "e", "Thank you!"),
    (None, 0, "f", "> At nine."),
    (1, 3, "c", ">When does the ferry leave?\nAlso at ten."),
]


def test_links_threads_and_texts(spark):
    df = spark.createDataFrame([(*m, 9) for m in MAIL], "conv_id long, turn long, role string, text string, depth int")
    got = sorted({tuple(r) for r in link_quotations(df).collect()}, key=str)
    want = [
        (1, 0, "a", "When does the ferry leave?\nAnd from which pier?", None, None, 1, 0, 0),
        (1, 1, "b", "At nine.\nThe north one.", 1, 0, 1, 0, 1),
        (1, 2, "a", "Thank you, that helps a lot!", 1, 1, 1, 0, 2),
        (1, 3, "c", "Also at ten.", 1, 0, 1, 0, 1),
        (1, 4, "d", "Hm.", None, None, 1, 4, 0),
        (2, 0, "e", "From another list.", 1, 2, 1, 0, 3),
        (2, 1, "e", "", None, None, 2, 1, 0),
        (2, 2, "e", "Thank you!", None, None, 2, 2, 0),
        (None, 0, "f", "", None, None, None, 0, 0),
    ]
    assert got == sorted(want, key=str)
    assert link_quotations(df).count() == len(MAIL)
    assert link_quotations(df.limit(0)).count() == 0


def test_long_reply_chain(spark):
    rows = [(7, n, "x", (f"> line {n - 1}\n" if n else "") + f"line {n}") for n in range(40)]
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert all((r.thread_turn, r.depth) == (0, r.turn) for r in got)


def test_quotations_are_found_by_passage(spark):
    # Made-up mail: quotations wrapped anew, deeper ones only, and short or common ones.
    rows = [
        (1, 0, "Hi\nThe meeting about the new harbour wall moves to Tuesday. Bring the old plans along"),
        (1, 1, "> The meeting about the new\n> harbour wall moves\n> to Tuesday.\nFine."),
        (1, 2, "On Monday someone wrote:\n>> The meeting about the new harbour\n>> wall moves to Tuesday. Bring\n>> the old plans along\nI will."),
        (2, 0, "> Hi\nWho is this?"),
        (3, 0, "Sent from a very small telephone"),
        (4, 0, "Sent from a very small telephone"),
        (5, 0, "> Sent from a very small telephone\nMine too."),
        (6, 0, "> bring the old\n> plans ALONG\nWhich plans?"),
        (7, 0, ">\n> >\nNothing quoted."),
        (8, 0, "first item\nsecond item"),
        (8, 1, "> second item\nYes."),
    ]
    got = link_quotations(spark.createDataFrame([(c, t, "x", m) for c, t, m in rows], "conv_id long, turn long, role string, text string"))
    links = {(r.conv_id, r.turn): (r.reply_conv, r.reply_turn) for r in got.collect() if r.reply_conv is not None}
    assert links == {(1, 1): (1, 0), (1, 2): (1, 0), (6, 0): (1, 0), (8, 1): (8, 0)}


def brute_links(messages):
    """The original of each message, by comparing every quoted part with every message before it."""
    normal = lambda s: re.sub(r"\s+", " ", s).strip(" ").lower()

    def parts(text, wanted):
        passages, single = [[]], set()
        for line in text.split("\n"):
            marks = re.match(r"(?:[ \t]?>)*", line)[0]
            plain = normal(line[len(marks) :])
            if marks.count(">") == wanted and plain:
                passages[-1].append(plain)
                single |= set(re.split(r"(?<=[.!?]) ", plain))
            else:
                passages.append([])
        return single | {x for p in passages for x in re.split(r"(?<=[.!?]) ", " ".join(p)) if x}

    own = {key: parts(text, 0) for key, text in messages.items()}
    found = {}
    for key, text in messages.items():
        quoted = next((q for q in (parts(text, n) for n in range(1, 9)) if q), set())
        votes = Counter()
        for part in quoted:
            writers = sorted(k for k in own if part in own[k])
            near = [k for k in writers if k[0] == key[0]][:1]
            far = writers[:1] if len(part) >= 20 and len({k[0] for k in writers}) == 1 else []
            original = next((k for k in near + far if k < key), None)
            if original:
                votes[original] += len(part)
        if votes:
            found[key] = max(votes, key=lambda k: (votes[k], k))
    return found


def test_links_equal_brute_force(spark, words):
    # Made-up exchanges that quote earlier messages of any conversation, wrapped anew.
    r = random.Random(4)
    sentence = lambda: " ".join(r.choice(words) for _ in range(r.randrange(1, 7))) + r.choice([".", "!", "?", ""])
    messages = {}
    for key in [(c, t) for c in range(12) for t in range(8)]:
        lines = [sentence() for _ in range(r.randrange(1, 5))]
        if messages and r.random() < 0.8:
            source = r.choice([m for k, m in messages.items() if k[0] == key[0] or r.random() < 0.1] or [sentence()])
            mark, width = r.choice(["> ", ">", ">> "]), r.randrange(15, 60)
            lines = [mark + x for line in source.split("\n") for x in textwrap.wrap(line, width)] + lines
        messages[key] = "\n".join(lines)
    rows = [(*key, "x", text) for key, text in messages.items()]
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    want = brute_links(messages)
    assert len(want) > 30
    assert {(r.conv_id, r.turn): (r.reply_conv, r.reply_turn) for r in got if r.reply_conv is not None} == want
