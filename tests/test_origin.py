"""Fetching. HTTP answers and the token are made up for the tests; no connection is opened."""

import gzip
import hashlib
import io
import tarfile
import urllib.error
import urllib.request

import pytest

from locuslake.plans.fetch import mirror_sources
from locuslake.sources.origin import Origin, ResumableResponseBody, mirror_name
from locuslake.sources.unpack import validate_container
from tests.compare import assert_rows
from tests.files import make_tar

URL = "https://publisher.example/a b.gz"
CONTENT = gzip.compress(b"content", mtime=0)


class FakeResponse(io.BytesIO):
    def __init__(self, status: int):
        super().__init__(b"body")
        self.status = status


@pytest.fixture
def serve(monkeypatch):
    """Patch urlopen to respond with the given status codes in order and record each request."""

    def patch_urlopen(*statuses: int | None) -> list[urllib.request.Request]:
        requests = []

        def fake_urlopen(request, timeout):
            status = statuses[len(requests)]
            requests.append(request)
            if status is None:
                raise urllib.error.URLError("no answer")
            if status >= 400:
                raise urllib.error.HTTPError(
                    request.full_url, status, "refused", None, None
                )
            return FakeResponse(status)

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return patch_urlopen


def test_transient_failures_are_retried(serve):
    requests = serve(None, 503, 200)
    assert Origin(backoff_seconds=0).open(URL).read() == b"body"
    assert [request.selector for request in requests] == ["/a%20b.gz"] * 3


@pytest.mark.parametrize("statuses", [(404,), (206,), (503, 503, 503)])
def test_non_200_status_raises_http_error(serve, statuses):
    requests = serve(*statuses)
    with pytest.raises(urllib.error.HTTPError) as exc_info:
        Origin(backoff_seconds=0).open(URL)
    assert (exc_info.value.code, len(requests)) == (statuses[-1], len(statuses))


def test_catalog_ids_are_fetched_from_base_url_without_leaking_token(serve):
    requests = serve(200)
    auth_header = {"Authorization": "Bearer made-up"}
    headers = {"https://catalog.example": auth_header}
    resolver = Origin(archives="https://catalog.example/files/", headers=headers)
    resolver.open("entry/1")
    assert requests[0].full_url == "https://catalog.example/files/entry%2F1"
    assert requests[0].unredirected_hdrs == auth_header
    assert "made-up" not in repr(resolver)


@pytest.mark.parametrize(
    "site",
    [
        "https://other.example",
        "http://own.example",
        "https://own.example.other.example",
    ],
)
def test_publisher_token_is_not_sent_to_other_origins(serve, site):
    requests = serve(200)
    Origin(headers={"https://own.example": {"Authorization": "made-up"}}).open(
        f"{site}/a.gz"
    )
    assert not requests[0].header_items()


def test_token_not_scoped_to_a_host_is_rejected():
    with pytest.raises(ValueError, match="per publisher"):
        Origin(headers={"Authorization": "made-up"})


def test_long_signed_urls_get_unique_names_within_filename_length_limit():
    names = {mirror_name(f"{URL}?signature={'0' * 400}{suffix}") for suffix in "12"}
    assert len(names) == 2
    assert max(map(len, names)) <= 255


def make_entries(spark, *sources):
    rows = [("trait", str(index), src) for index, src in enumerate(sources)]
    return spark.createDataFrame(rows, "dataset string, entry string, src string")


def test_mirroring_reports_every_entry_and_fetches_each_source_once(spark, tmp_path):
    (tmp_path / mirror_name(URL)).write_bytes(CONTENT)
    entries_df = make_entries(spark, URL, URL, "absent", None)
    mirror_dir = tmp_path / "mirror"
    digest = hashlib.sha256(CONTENT).hexdigest()

    report = mirror_sources(entries_df, str(mirror_dir), Origin(str(tmp_path)))
    assert_rows(
        report.selectExpr("status", "size_bytes", "sha256", "error IS NOT NULL"),
        [("fetched", len(CONTENT), digest, False)] * 2
        + [("failed", None, None, True)] * 2,
    )
    assert [path.read_bytes() for path in mirror_dir.iterdir()] == [CONTENT]

    rerun_report = mirror_sources(
        entries_df, str(mirror_dir), Origin(str(tmp_path / "gone"))
    )
    assert_rows(rerun_report.select("status"), [("present",)] * 2 + [("failed",)] * 2)


@pytest.mark.parametrize("body", [b"<html>Please log in</html>", CONTENT[:-4], b""])
def test_invalid_or_truncated_download_leaves_mirror_empty(spark, tmp_path, body):
    class InvalidBodyResolver(Origin):
        def open(self, src):
            return io.BytesIO(body)

    report = mirror_sources(
        make_entries(spark, URL), str(tmp_path), InvalidBodyResolver()
    )
    assert report.first().status == "failed"
    assert not list(tmp_path.iterdir())


class TruncatedResponse(io.BytesIO):
    length = 10


def read_with_retries(*responses: io.BytesIO) -> bytes:
    return ResumableResponseBody(
        iter(responses).__next__, attempts=len(responses)
    ).read()


def test_truncated_response_is_retried():
    responses = TruncatedResponse(b"who"), TruncatedResponse(b"w"), io.BytesIO(b"whole")
    assert read_with_retries(*responses) == b"whole"
    with pytest.raises(ConnectionError, match="10 bytes early"):
        read_with_retries(TruncatedResponse(b"who"), TruncatedResponse(b"whol"))
    with pytest.raises(OSError, match="changed"):
        read_with_retries(TruncatedResponse(b"who"), io.BytesIO(b"other"))


def test_tar_validation_requires_both_end_of_archive_blocks():
    archive = make_tar({"a.gz": CONTENT})
    validate_container(io.BytesIO(archive[:2048]), "assay")
    with pytest.raises(tarfile.ReadError, match="cut off"):
        validate_container(io.BytesIO(archive[:1536]), "assay")
