import random
import zlib

from tillroll.llm.archives import base32_sha1, page_record, read_archives, salvage, write_archives, zero_ended

PAGES = "page_id bigint, url string, html string, payload string"


def test_pages_come_back_as_written(spark, scratch_dir):
    long = "".join(random.Random(3).choices("abcdefgh", k=300_000))
    rows = [
        (1, "http://a.example/", "<p>same</p>", "x"),
        (2, "http://b.example/\r\nWARC-Type: fake", "<p>same</p>", "x"),
        (3, None, None, "x"),
        (4, "", "", "x"),
        (5, "http://c.example/ü", "WARC/1.1\r\n\r\n\r\n\0 é", "x"),
        (6, "http://d.example/", long, "x"),
        (2, "http://b.example/", "<p>same</p>", "x"),
        (None, "http://e.example/", "alone", "x"),
    ]
    write_archives(spark.createDataFrame(rows, PAGES), f"{scratch_dir}/archives", records_per_file=3)
    found = read_archives(spark, f"{scratch_dir}/archives", payloads=True).collect()
    assert not any(r.problem for r in found)
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in found)
    refers = {(1, "<p>same</p>"): 2, (3, None): 4}
    assert got == sorted(
        (
            f"<urn:page:{page or ''}>",
            "revisit" if (page, html) in refers else "response",
            f"<urn:page:{refers[page, html]}>" if (page, html) in refers else None,
            base32_sha1((html or "").encode()),
            len((html or "").encode()),
        )
        for page, _, html, _ in rows
    )
    payloads = {r.record_id: bytes(r.payload).decode() for r in found if r.record_type == "response"}
    assert payloads["<urn:page:6>"] == long and payloads["<urn:page:5>"] == rows[4][2]


def test_an_empty_table_gives_an_empty_archive(spark, scratch_dir):
    write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/archives")
    assert read_archives(spark, f"{scratch_dir}/archives").count() == 0


def test_salvage_goes_on_after_damage():
    # The damage below is made up for this test.
    records = [page_record(i, f"http://a.example/{i}", f"page {i} ".encode() * 50, None, "2020-01-01T00:00:00Z") for i in range(6)]
    members = [zero_ended(record) for record in records]
    members[1] = members[1][:40] + b"????" + members[1][44:]
    members[4] = members[4][:-30]
    plain = records[5].replace(b"page 5 page", b"page 5 pagE", 1)
    archive = b"junk" + b"".join(members[:5]) + plain + records[3]
    found = list(salvage(archive))
    assert [r["record_id"] for r in found if "problem" not in r] == [f"<urn:page:{i}>" for i in (0, 2, 3, 3)]
    gaps = [(r["offset"], r["length"]) for r in found if "problem" in r]
    ends = [4]
    for member in members[:5]:
        ends.append(ends[-1] + len(member))
    assert gaps == [(0, 4), (ends[1], len(members[1])), (ends[4], len(members[4]) + len(plain))]
    assert sum(r["length"] for r in found) == len(archive)


def test_one_bad_record_costs_no_other_of_its_member():
    # The damage below is made up for this test.
    rng = random.Random(4)
    pages = [bytes(rng.choices(range(256), k=9000)) for _ in range(20)]
    records = [page_record(i, f"http://a.example/{i}", page, None, "2020-01-01T00:00:00Z") for i, page in enumerate(pages)]

    def ids(archive):
        found = list(salvage(archive))
        return [None if "problem" in r else int(r["record_id"][10:-1]) for r in found]

    wrong = [*records]
    wrong[7] = wrong[7][:-9] + bytes([wrong[7][-9] ^ 1]) + wrong[7][-8:]
    assert ids(zero_ended(b"".join(wrong)) + records[3]) == [*range(7), None, *range(8, 20), 3]

    for level in (0, 6):  # stored and compressed
        pack = zlib.compressobj(level, zlib.DEFLATED, 31)
        member = pack.compress(b"".join(records)) + pack.flush()
        cut = len(member) // 2
        assert ids(member[:cut] + zero_ended(records[3])) == [*range(10 if level == 0 else 9), None, 3]
        assert ids(member[:-4] + b"\1\1\1\1" + records[3]) == [*range(20), None, 3]
        flipped = ids(member[:cut] + bytes([member[cut] ^ 64]) + member[cut + 1 :])
        assert flipped[:9] == [*range(9)] and None in flipped
        assert len(set(flipped) - {None}) == len([i for i in flipped if i is not None])


def test_a_page_with_a_very_long_url_comes_back():
    url = "data:text/html," + "a" * 100_000
    record = page_record(1, url, b"page", None, "2020-01-01T00:00:00Z")
    for archive in (record, zero_ended(record)):
        (found,) = salvage(archive)
        assert (found["target_uri"], found["payload"]) == (url, b"page")


def test_members_end_in_zero_and_stay_valid():
    for size in (0, 10, (1 << 24) + 5):
        packed = zero_ended(b"a" * size)
        assert packed[-1] == 0
        first = zlib.decompressobj(31)
        assert len(first.decompress(packed)) == size


def test_records_of_other_writers_are_read():
    record = page_record(1, "http://a.example/", b"page", None, "2020-01-01T00:00:00Z")
    digest = f"sha1:{base32_sha1(b'page')}".encode()
    names = record.replace(b"WARC-Type: ", b"warc-type:").replace(b"Content-Length", b"content-length").replace(b"WARC-Payload-Digest", b"Warc-Payload-digest")
    other = record.replace(digest, b"sha256:0123")
    found = list(salvage(names + other + record.replace(digest, b"sha1:WRONG")))
    assert [r.get("payload_digest") for r in found] == [base32_sha1(b"page"), "sha256:0123", None]
    assert [r.get("record_type") for r in found] == ["response", "response", None]
