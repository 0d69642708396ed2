"""Write web pages as WARC archives, and read archives back record by record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.storage import read_table, shared_folder

#: Equal payloads of at least this many bytes are stored once.
MIN_PAYLOAD = 100
#: An archive is closed once it has this many compressed bytes.
ARCHIVE = 8 << 20
#: Bytes that the reader decompresses at a time.
STEP = 1 << 16
DATE = "2025-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: An empty gzip member, which ends every archive.
END = bytes.fromhex("1f8b08000000000000ff 0300 00000000 00000000")
#: How every gzip member begins, and the digests that can be checked.
GZIP = bytes.fromhex("1f8b08")
DIGESTS = ("sha1", "sha256", "sha512", "md5")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, valid boolean"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit leaves the payload to the page it refers to."""
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0
    for batch in batches:
        for page_id, url, html, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
            whole = [None if pd.isna(x) else int(x) for x in (page_id, refers_to)]
            held.append(record(whole[0], url, (html or "").encode(), digest, whole[1]))
            size += len(held[-1])
            if size >= ARCHIVE:
                yield pd.DataFrame({"archive": [b"".join(held)]})
                held, size = [], 0
    if held:
        yield pd.DataFrame({"archive": [b"".join(held)]})


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every row of ``pages`` (page_id, url, html) to the archives of a new folder.

    Of pages with equal payloads of MIN_PAYLOAD bytes or more, the one with the
    smallest page_id is a response and the others are revisits that refer to it.
    Rows that repeat that page_id are responses too, and so are all pages when
    none of them has an id. A null html is an empty payload.
    """
    rows = pages.select(
        F.col("page_id").cast("string").cast("long").alias("page_id"), "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest")
    )
    first = rows.where(F.octet_length("html") >= MIN_PAYLOAD).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "digest", "left")
    rows = rows.withColumn("refers_to", F.expr("if(not page_id <=> first, first, null)")).drop("first")
    archives = rows.mapInPandas(packed, "archive binary")
    # the text writer puts out the bytes as they are, one archive a file, each followed by END
    writer = archives.select(F.col("archive").cast("string")).write.option("encoding", "ISO-8859-1")
    writer.option("lineSep", END.decode("latin-1")).option("maxRecordsPerFile", 1).text(folder)


def members(archive: bytes) -> Iterator[bytes | None]:
    """The content of each gzip member, decompressed in small steps; None for a
    damaged one, after which the next member that can be read follows."""
    view, at = memoryview(archive), 0
    while at < len(view):
        start, unpacker, content = at, zlib.decompressobj(wbits=31), []
        try:
            while not unpacker.eof:
                if at >= len(view):
                    raise zlib.error("the archive ends inside a record")
                step = view[at : at + STEP]
                content.append(unpacker.decompress(step))
                at += len(step) - len(unpacker.unused_data)
        except zlib.error:
            yield None
            at = next_record(archive, start + 1)
        else:
            yield b"".join(content)


def next_record(archive: bytes, at: int) -> int:
    """Where the next gzip member that starts a WARC record begins, or the archive's end."""
    while (at := archive.find(GZIP, at)) >= 0:
        try:
            if zlib.decompressobj(wbits=31).decompress(archive[at : at + 1024], 5) == b"WARC/":
                return at
        except zlib.error:
            pass
        at += 1
    return len(archive)


def page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def digest_holds(stated: str | None, data: bytes) -> bool | None:
    """Whether ``data`` has the digest that a header states as ``algorithm:value``, in
    hexadecimal or base 32. None if there is none or its algorithm isn't known."""
    name, _, value = (stated or "").partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in DIGESTS:
        return None
    found = hashlib.new(name, data).digest()
    return value.strip(" =").lower() in (found.hex(), base64.b32encode(found).decode().strip("=").lower())


def parsed(content: bytes | None) -> tuple | None:
    """A row of RECORD; ``valid`` says whether length and stated digests hold.

    None for a member without a record. A damaged member (None), or one whose
    headers give no length, is a row without a type that isn't valid.
    """
    if content == b"":
        return None
    head, _, rest = (content or b"").partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip(" \t") for k, _, v in (x.partition(":") for x in lines)}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/") or not (length.isascii() and length.isdigit()):
        return None, None, None, None, None, None, None, False
    block = rest[: int(length)]
    kind, http = fields.get("warc-type"), fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if http else block
    whole = kind != "revisit"
    stated, size = fields.get("warc-payload-digest"), fields.get("warc-payload-length", "")
    valid = rest[int(length) :] == b"\r\n\r\n" and digest_holds(fields.get("warc-block-digest"), block) is not False
    valid = valid and not (whole and digest_holds(stated, payload) is False)
    return (
        page_number(fields.get("warc-record-id")), fields.get("warc-target-uri"), kind, page_number(fields.get("warc-refers-to")),
        len(payload) if whole else int(size) if size.isascii() and size.isdigit() else None,
        hashlib.sha256(payload).hexdigest() if whole else stated and stated.removeprefix("sha256:"), payload if whole else None, valid,
    )


def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [x.split()[0] for x in RECORD.split(", ")]
    for batch in batches:
        for archive in batch["content"]:
            rows, size = [], 0
            for content in members(archive):
                if row := parsed(content):
                    rows.append(row)
                    size += len(content or b"")
                if size >= ARCHIVE:
                    yield table(rows, columns)
                    rows, size = [], 0
            yield table(rows, columns)


def table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=columns)
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row (see RECORD) for each record of all archives in ``folder``, whoever wrote them.

    Records of any type are read. ``payload_digest`` is the SHA-256 of the payload
    read, or what a revisit states. ``page_id`` and ``refers_to`` are known only in
    archives of ``write_archives``. Records whose length or stated digest is wrong
    come with ``valid`` false, as does a damaged gzip member, which has no other values.
    """
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(unpacked, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to archives and read back: its record's type, payload and reference."""
    folder = shared_folder(spark)
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "valid")
