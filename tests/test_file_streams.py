import os
from revsieve.streaming import file_arrival as FA
from tests import brute_pipeline as brute


def made_up_export(path, text, time):
    """A CSV export of one row whose review text is given."""
    row = dict.fromkeys(brute.PAYLOAD, "x") | {
        "discount_percentage": "5%", "user_id": "A" * 28 + "1", "user_name": "Ana", "rating": "4", "review_content": text
    }
    path.write_text(",".join(f'"{c}"' for c in row) + "\n" + ",".join(row.values()) + "\n")
    os.utime(path, (time, time))


def run(spark, root, checkpoint):
    query = FA.start_file_stream(
        spark, f"{root}/land", str(root), f"{root}/{checkpoint}", f"{root}/skipped", FA.labelling_job(f"{root}/out")
    )
    query.awaitTermination()
    assert query.exception() is None
    return {r.export_file: r.review_content for r in FA.read_labelled_output(spark, f"{root}/out").collect()}


def test_replayed_file_without_rows_has_no_output(spark, tmp_path):
    (tmp_path / "land").mkdir()
    for name, text in (("a.csv", "Good sound"), ("b c.csv", "bad <b>fit</b>")):
        made_up_export(tmp_path / "land" / name, text, 1e9)
    assert run(spark, tmp_path, "first") == {"land/a.csv": "good sound", "land/b c.csv": "bad fit"}
    made_up_export(tmp_path / "land" / "a.csv", " ", 1e9 + 5)
    assert run(spark, tmp_path, "second") == {"land/b c.csv": "bad fit"}


def test_many_small_files_share_a_batch(spark, tmp_path):
    (tmp_path / "land").mkdir()
    for i in range(70):
        made_up_export(tmp_path / "land" / f"{i}.csv", f"text {i}", 1e9 + i)
    batches = []
    job = lambda _, rows, files: batches.append((len(files), rows.count()))
    folders = [f"{tmp_path}/{name}" for name in ("land", "", "checkpoint", "skipped")]
    FA.start_file_stream(spark, *folders, job).awaitTermination()
    assert batches == [(70, 70)]
