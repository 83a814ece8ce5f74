"""Secrets in awkward texts: the scan's time follows the length of the text, whatever it holds."""

import time

import pytest

from tidemark.llm.secret_scan import SecretFinder, key_blocks

MARK = "-----BEGIN PRIVATE KEY-----\n"
# Made-up texts that tempt a search to start over and over.
AWKWARD = [MARK + "Ab: " * 10_000, MARK + "Ab: x\n" * 10_000, MARK * 4_000, "-----BEGIN " * 5_000, MARK + "A" * 31 + "\n", "-----BEGIN " + "A " * 30_000,
           (MARK + "Ab: ") * 3_000, MARK + "\\n" * 20_000, MARK + ("A" * 40 + "\n") * 2_000, "token=" * 10_000, "key: " * 10_000,
           "secret = \"" + "=" * 50_000, "AKIA" * 10_000, "password" + " " * 50_000 + "=", "a" * 100_000, "key " + "Ab1/" * 20_000]


@pytest.mark.parametrize("text", AWKWARD, ids=range(len(AWKWARD)))
def test_time_follows_the_length(text):
    finder = SecretFinder([])

    def seconds(text):
        start = time.process_time()
        finder.spans(text)
        return time.process_time() - start

    once = min(seconds(text) for _ in range(2))
    assert once < 1 and seconds(text * 4) < 10 * once + 0.5


def test_key_blocks_are_found_whole():
    """Made-up keys: with headers, in a string, with a short last line and a checksum, and cut off."""
    full = "\n".join(["Ab1+" * 16] * 3)
    for body in (full, f"{full}\nAb1=", f"{full}\nAb1=\n=xY2z", "Q" * 32):
        for before, after in (("", "\n-----END PRIVATE KEY-----"), ("Proc-Type: 4,ENCRYPTED\nDEK-Info: AES\n\n", "\n-----END")):
            text = f"x {MARK}{before}{body}{after} y"
            assert [text[a:b] for a, b in key_blocks(text)] == [body]
            quoted = text.replace("\n", "\\n")
            assert [quoted[a:b] for a, b in key_blocks(quoted)] == [body.replace("\n", "\\n")]
    assert [*key_blocks(f"{MARK}{full}\nand more text")] == [(len(MARK), len(MARK) + len(full))]
    assert not [*key_blocks(f"{MARK}short\n{MARK}")]
