"""Generate labelled text for training the secret tagger.

Real credentials cannot be stored as training data, so synthetic ones are inserted into corpus passages, along with
hard negatives such as checksums and placeholders. All credentials here are randomly generated and grant no access.
"""

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, substring

from tickloom.llm.columns import bounded_sample, hash_bucket
from tickloom.llm.secret_scan import match_rules
from tickloom.llm.spans import Span, spans_to_arrow

_PASSAGE_CHARS = 240
_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Names of secret and non-secret settings, and templates for assigning values to them.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey access_key secret_key private_key client_secret "
    "auth_token access_token db_password credentials auth"
).split()
_NON_SECRET_NAMES = "commit sha256 checksum md5 digest etag id request_id uuid version name user host path build".split()
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{}"',
    "{name} = '{}'",
    "{name}={}",
    "{name}: {}",
    '"{name}": "{}",',
    "export {name}={}",
    "--{name} {}",
    "the {name} is {}",
    "<{name}>{}</{name}>",
    "https://example.com/api?{name}={}&page=2",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://admin:{}@db.example.com/main",
)
# Well-known prefixes of access keys and JWTs.
_KEY_PREFIXES = ("ghp_", "glpat-", "sk_live_", "sk-", "xoxb-", "AIza", "npm_", "eyJ")
_PLACEHOLDERS = (
    "None",
    "null",
    "${SECRET}",
    "$TOKEN",
    "<your-key>",
    "********",
    "os.environ[name]",
    "required",
)
_FILE_NAMES = (
    None,
    None,
    "settings.env",
    "config.yaml",
    "main.py",
    "deploy.sh",
    "packages.lock",
)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_word(rng: Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 3, 9)


def _random_key(rng: Random) -> str:
    """Generate a key with a well-known prefix, which is a secret regardless of context."""
    if rng.random() < 0.15:
        return rng.choice(("AKIA", "ASIA")) + _random_string(
            rng, string.ascii_uppercase + string.digits, 16, 16
        )
    parts = [
        _random_string(rng, _BASE62, 16, 40) for _ in range(rng.choice((1, 1, 1, 2, 3)))
    ]
    return rng.choice(_KEY_PREFIXES) + rng.choice(".-_").join(parts)


def _random_identifier(rng: Random) -> str:
    """Generate a hex string or UUID. Whether it is a secret depends on the name it is assigned to."""
    return rng.choice(
        [_random_string(rng, _HEX, 16, 64), str(uuid.UUID(int=rng.getrandbits(128)))]
    )


def _random_secret(rng: Random) -> str:
    password = (
        _random_word(rng).title()
        + rng.choice(("", "!", "#", "@", "_"))
        + _random_string(rng, string.digits, 1, 4)
    )
    base64_like = _random_string(rng, _BASE62 + "+/", 20, 60) + "=" * rng.randint(0, 2)
    strong_password = _random_string(rng, _BASE62 + "!#$%*", 8, 20)
    alphanumeric = _random_string(rng, _BASE62, 12, 48)
    return rng.choice(
        [
            _random_key(rng),
            _random_identifier(rng),
            alphanumeric,
            password,
            base64_like,
            strong_password,
        ]
    )


def _random_non_secret(rng: Random) -> str:
    numbers = [str(rng.randint(0, 255)) for _ in range(4)]
    return rng.choice(
        [
            _random_word(rng),
            _random_word(rng) + _random_word(rng).title() + _random_word(rng).title(),
            _random_string(rng, string.digits, 1, 19),
            ".".join(numbers[: rng.randint(2, 4)]),
            "+{} ({}) {}-{}".format(*numbers),
            f"{_random_word(rng)}.{numbers[0]}@{_random_word(rng)}{rng.randint(0, 9)}.example.com",
            f"https://{_random_word(rng)}.example.com/{_random_word(rng)}/{numbers[0]}",
            f"{_random_word(rng).upper()}-{rng.randint(1, 9)}.0",
        ]
    )


def _generate_line(rng: Random) -> tuple[str, str, str]:
    """Generate a line as (prefix, secret, suffix). About half of the lines contain no secret."""
    is_secret = rng.random() < 0.5
    is_placeholder = rng.random() < 0.2
    name = rng.choice(
        _SECRET_NAMES if is_secret or is_placeholder else _NON_SECRET_NAMES
    )
    template = rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice((name, name, name.upper()))
    )
    if is_secret:
        choices = [
            (template, _random_secret(rng)),
            (rng.choice(_SECRET_TEMPLATES), _random_secret(rng)),
            ("{}", _random_key(rng)),
        ]
        template, secret = rng.choices(choices, (4, 1, 1))[0]
        prefix, suffix = template.split("{}")
        return prefix, secret, suffix
    if is_placeholder:
        return template.format(rng.choice(_PLACEHOLDERS)), "", ""
    return (
        rng.choice(
            [
                template.format(_random_identifier(rng)),
                template.format(_random_non_secret(rng)),
                _random_non_secret(rng),
            ]
        ),
        "",
        "",
    )


def _generate_example(rng: Random, passage: str) -> tuple[str, str | None, list[Span]]:
    """Insert a synthetic line into the passage at a word boundary, or generate a small file of synthetic lines."""
    if rng.random() < 0.6:
        insert_pos = passage.find(" ", rng.randint(0, len(passage))) + 1
        text, remainder, n_lines, path, separator = (
            passage[:insert_pos],
            passage[insert_pos:],
            1,
            None,
            rng.choice("  \n"),
        )
    else:
        text, remainder, n_lines, path, separator = (
            "",
            "",
            rng.randint(1, 6),
            rng.choice(_FILE_NAMES),
            "\n",
        )
    spans = []
    for prefix, secret, suffix in (_generate_line(rng) for _ in range(n_lines)):
        text += prefix
        if secret:
            spans.append(Span(len(text), len(text) + len(secret), "secret"))
        text += secret + suffix + separator
    return text + remainder, path, spans


def generate_training_examples(
    docs: DataFrame, n_examples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows (text, path, spans) from a deterministic sample of at most that many ``docs``.

    Passages that match a secret rule are excluded. Passages are reused if there are too few, and an empty passage
    is used if there are none.
    """
    start = 1 + hash_bucket(greatest(length("text") - _PASSAGE_CHARS, lit(1)), "text")
    doc_passages = docs.select(
        "doc_id", substring("text", start, _PASSAGE_CHARS).alias("passage")
    )
    sample = bounded_sample(
        doc_passages, n_examples, lit(seed), "doc_id", "passage"
    ).collect()
    passages = sorted(
        {row.passage for row in sample if row.passage and not match_rules(row.passage)}
    ) or [""]
    rng = Random(seed)
    texts, paths, spans = zip(
        *(
            _generate_example(rng, passages[i % len(passages)])
            for i in range(n_examples)
        )
    )
    table = pa.table(
        {
            "text": texts,
            "path": pa.array(paths, pa.string()),
            "spans": spans_to_arrow(spans),
        }
    )
    return docs.sparkSession.createDataFrame(table)
