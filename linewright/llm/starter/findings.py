"""Synthetic secrets and hard negatives, each in a realistic context.

All values are randomly generated; none is a real credential.
"""

import uuid
from collections.abc import Iterator
from functools import cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from linewright.llm.secret_scan import SecretModel
from linewright.llm.starter.prose import Prose

TRAINING_FINDINGS = 16_000

HEX = digits + "abcdef"
BASE62 = ascii_letters + digits
# Documented API key prefixes of well-known services.
KEY_PREFIXES = (
    "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- AIza hf_ npm_ SG.".split()
)
# Config keys that hold secrets, and keys that hold similar-looking non-secret values.
SECRET_NAMES = (
    "password passwd pwd pass passphrase db_password secret client_secret secret_key token "
    "access_token auth_token api_key apikey x-api-key access_key private_key key auth credential"
).split()
NON_SECRET_NAMES = (
    "id user_id request_id uuid commit revision sha256 md5 checksum etag digest version name "
    "title path file url host date color class order phone note status type"
).split()
# Common words in code identifiers and placeholders.
CODE_WORDS = (
    "get set user account config request handler manager factory service data value string "
    "index default client server buffer stream token key password secret item list max"
).split()
PLACEHOLDERS = (
    "your_api_key_here changeme REPLACE_ME placeholder xxxxxxxxxxxxxxxx ******** undefined "
    "required example-token YOUR_PASSWORD redacted os.environ process.env.API_KEY $DB_PASSWORD"
).split()
ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "{} = '|';",
    "{} = |",
    "--{}=|",
)


@cache
def starter_secret_model() -> SecretModel:
    """Return a secret model trained on synthetic findings, cached per process."""
    return SecretModel.from_examples(generate_labelled_findings(TRAINING_FINDINGS))


def generate_labelled_findings(
    count: int, seed: int = 1
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield `(left_context, value, right_context, is_secret)` training examples."""
    prose = Prose(seed)
    for _ in range(count):
        is_secret = prose.chance(0.4)
        template, value = (
            _random_secret(prose) if is_secret else _random_hard_negative(prose)
        )
        before, after = template.split("|")
        prefix = prose.sentences(1, 1)[: prose.choice([None, -1])] + prose.choice(
            "  \n"
        )
        suffix = prose.choice([" ", " ", "\n", ". ", ", "]) + prose.words(1, 3).lower()
        yield prefix * prose.chance(0.9) + before, value, after + suffix * prose.chance(
            0.9
        ), is_secret


def _random_secret(prose: Prose) -> tuple[str, str]:
    """Return `(template, secret)`, where `|` marks the secret's position in the template."""
    assignment = _random_assignment(prose, SECRET_NAMES)
    connection_url = f"{prose.choice(['postgres', 'mysql', 'https', 'amqp'])}://{prose.name()}:|@db.example"
    auth_context = prose.choice(
        ["Authorization: Bearer |", "Bearer |", "the key is |", "my token |"]
    )
    single_case_alphabet = prose.choice([HEX.upper(), ascii_lowercase + digits])
    return prose.choice(
        [
            (
                prose.choice(["|", "|", assignment, auth_context]),
                _random_api_key(prose),
            ),
            (
                prose.choice(["|", _random_assignment(prose, [prose.name()])]),
                _random_api_key(prose),
            ),
            (prose.choice([assignment, auth_context]), prose.characters(HEX, 16, 64)),
            (assignment, prose.characters(single_case_alphabet, 12, 48)),
            (
                prose.choice([assignment, assignment, connection_url]),
                _random_password(prose),
            ),
        ]
    )


def _random_hard_negative(prose: Prose) -> tuple[str, str]:
    assignment = _random_assignment(prose, NON_SECRET_NAMES)
    generic_context = prose.choice(
        ["|", "|", assignment, _random_assignment(prose, [prose.name()])]
    )
    base64_context = prose.choice(["data:image/png;base64,|", 'integrity="sha384-|"'])
    return prose.choice(
        [
            (
                prose.choice(["|", assignment, "commit |"]),
                prose.characters(HEX, 16, 64),
            ),
            (
                prose.choice(["|", assignment]),
                str(uuid.UUID(int=prose.getrandbits(128))),
            ),
            (
                _random_assignment(prose, SECRET_NAMES),
                prose.choice([*PLACEHOLDERS, _random_identifier(prose)]),
            ),
            (generic_context, _random_identifier(prose)),
            (generic_context, _random_number(prose)),
            (generic_context, _random_number(prose)),
            (
                generic_context,
                prose.name() + prose.name() + prose.choice(["", ".", "!!"]),
            ),
            (prose.choice([generic_context, "https:|", "http:|"]), _path(prose)),
            prose.choice(
                [
                    (f"{prose.name()}.{prose.randrange(99)}@|", _random_host(prose)),
                    (
                        f"|@{_random_host(prose)}",
                        f"{prose.name()}{prose.name()}.{prose.randrange(99)}",
                    ),
                    (
                        "data:|;base64,",
                        prose.choice(["image/png", "image/jpeg", "font/woff2"]),
                    ),
                    (base64_context, prose.characters(BASE62 + "+/", 40, 96)),
                ]
            ),
        ]
    )


def _random_assignment(prose: Prose, names: list[str]) -> str:
    name = prose.choice([str.lower, str.lower, str.upper, str.title])(
        prose.choice(names)
    )
    return prose.choice(ASSIGNMENT_TEMPLATES).format(name)


def _random_api_key(prose: Prose) -> str:
    def random_chars(extra_chars: str, min_length: int, max_length: int) -> str:
        return prose.characters(BASE62 + extra_chars, min_length, max_length)

    return prose.choice(
        [
            prose.choice(KEY_PREFIXES) + random_chars("", 20, 48),
            prose.choice(KEY_PREFIXES) + random_chars("_-", 20, 48),
            f"xoxb-{prose.characters(digits, 11)}-{prose.characters(digits, 12)}-{random_chars('', 24, 24)}",
            prose.choice(["AKIA", "ASIA"])
            + prose.characters(ascii_uppercase + digits, 16),
            f"eyJ{random_chars('', 16, 33)}.eyJ{random_chars('', 20, 60)}.{random_chars('_-', 43, 43)}",
            random_chars("+/", 28, 64) + prose.choice(["", "=", "=="]),
            random_chars("", 20, 48),
        ]
    )


def _random_password(prose: Prose) -> str:
    word = prose.choice([str.lower, str.title])(prose.name() + prose.name())
    memorable = (
        word + prose.characters(digits, 1, 4) + prose.choice(["", "!", "#", "$"])
    )
    return prose.choice([memorable, prose.characters(BASE62 + "!#$%&*_-", 8, 20)])


def _random_identifier(prose: Prose) -> str:
    count = prose.randint(2, 5)
    words = [
        prose.choice(CODE_WORDS) if prose.chance(0.6) else prose.name()
        for _ in range(count)
    ]
    camel = words[0] + "".join(map(str.title, words[1:]))
    joined = prose.choice("_-.").join(words)
    suffix = prose.choice(["", "", "", "2", "64", "_v2", "-2020"])
    return (
        prose.choice([camel, camel[0].upper() + camel[1:], joined, joined.upper()])
        + suffix
    )


def _random_number(prose: Prose) -> str:
    pattern = prose.choice(
        [
            "#" * prose.randint(8, 20),
            "####-####-####-####",
            "+##-###-###-####",
            "###.###.###.###",
        ]
        + ["20##-0#-1#T##", "20##-0#-2#", "v#.##.#-rc#+build.###", "978-#-###-#####-#"]
        + ["DE" + "#" * 20, "INV-20##-########"]
    )
    return "".join(prose.choice(digits) if char == "#" else char for char in pattern)


def _random_host(prose: Prose) -> str:
    subdomain = prose.choice(["www", "mail", prose.name()]) + prose.characters(
        digits, 0, 2
    )
    return f"{subdomain}.{prose.choice(['example', prose.name()])}.{prose.choice(['com', 'org'])}"


def _path(prose: Prose) -> str:
    segments = [
        prose.choice(
            [prose.name(), _random_identifier(prose), str(prose.randrange(9999))]
        )
    ]
    segments += [prose.name() for _ in range(prose.randint(0, 2))]
    root = prose.choice([f"//{_random_host(prose)}", "/usr/lib", "src"])
    return "/".join([root, *segments]) + prose.choice(["", ".html", ".py", ".tar.gz"])
