"""Archives: exact round trip, revisits, and recovery around made-up damage."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from keyloom.llm.web_archives import archived_pages, read_archives, salvage, write_archives

SCHEMA = "page_id long, url string, html string, record_type string"


def made_up_pages():
    rnd = random.Random(1)
    long = "<p>é</p>" * 200
    rows = [(i, f"http://x/{i}", "".join(rnd.choices("ab <>\r\n€", k=rnd.randint(0, 3000))), "z")
            for i in range(60)]
    rows += [(100 + i, "http://y/ a\nb", long, "") for i in range(4)]
    rows += [(200, None, None, None), (201, "", "", ""), (202, "u", "short", ""), (203, "u", "short", ""),
             (204, "u", "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9, "")]
    return rows


def test_pages_come_back(spark, scratch_dir):
    rows = made_up_pages()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: r for r in archived_pages(spark, scratch_dir, f"{scratch_dir}/warc").collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        body = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        later = max(i for i, _, other, _ in rows if (other or "") == (html or ""))
        revisit = len(body) >= 1000 and later != page_id
        assert (r.record_type, r.refers_to) == (("revisit", later) if revisit else ("response", None))
    back = read_archives(spark, f"{scratch_dir}/warc").where("record_type = 'response'")
    bodies = {r.record_id: bytes(r.payload).decode() for r in back.collect()}
    assert bodies["urn:page:204"] == rows[-1][2]


def test_damage_is_quarantined(spark, scratch_dir):
    write_archives(spark.createDataFrame(made_up_pages(), SCHEMA).coalesce(1), f"{scratch_dir}/w")
    name = next(x for x in os.listdir(f"{scratch_dir}/w") if x.startswith("part-"))
    with open(f"{scratch_dir}/w/{name}", "rb") as f:
        plain = f.read()
    records = [(at, plain[at:at + n]) for at, n, record, _ in salvage(plain) if record]
    assert b"".join(x for _, x in records) == plain
    members = [gzip.compress(x) for _, x in records]
    for parts in ([x for _, x in records], members):
        hurt = list(parts)
        hurt[5] = parts[5][:len(parts[5]) // 2]  # made-up damage: cut off, overwritten, noise
        hurt[20] = parts[20][:-30] + b"#" * 30
        hurt.insert(30, b"noise between records")
        found = list(salvage(b"".join(hurt)))
        assert sum(1 for x in found if x[2]) == len(records) - 2
        assert sum(x[1] for x in found) == len(b"".join(hurt))
        assert [x[:2] for x in found if x[2] is None] == [
            (len(b"".join(hurt[:i])), len(hurt[i])) for i in (5, 20, 30)]
    assert list(salvage(b"")) == []


def test_long_addresses_and_repeated_ids_come_back(spark, scratch_dir):
    rows = [(1, "http://x/" + "a" * 70_000, "long address", ""), (2, "u", "twice", ""), (2, "u", "twice", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/pages.parquet")
    assert sorted(r.page_id for r in archived_pages(spark, scratch_dir).collect()) == [1, 2, 2]


def test_sound_records_of_a_damaged_member_come_back(spark, scratch_dir):
    write_archives(spark.createDataFrame(made_up_pages()[:12], SCHEMA).coalesce(1), f"{scratch_dir}/w")
    name = next(x for x in os.listdir(f"{scratch_dir}/w") if x.startswith("part-"))
    with open(f"{scratch_dir}/w/{name}", "rb") as f:
        plain = f.read()
    records = [plain[at:at + n] for at, n, record, _ in salvage(plain) if record]
    hurt = list(records)
    hurt[4] = hurt[4][:-20] + b"#" * 20  # made-up damage to one record of the member
    cut = gzip.compress(b"".join(records))[:-4000]
    for member, least in ((gzip.compress(b"".join(hurt)), len(records) - 1), (cut, 1)):
        data = member + gzip.compress(records[0])
        found = list(salvage(data))
        assert sum(x[2] is not None for x in found) >= least + 1
        assert [x[:2] for x in found if x[2] is None] == [(0, len(member))]


def test_no_pages(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/pages.parquet")
    assert archived_pages(spark, scratch_dir).count() == 0
