"""Language-agnostic filler text, so starter models don't overfit to one language."""

from random import Random

_ONSETS = ("", *"b c d f g h j k l m n p r s t v w z ch sh st th tr qu sch".split())
_RHYMES = "a e i o u an ar en er es ie in on ou ing ent é ü ó".split()
# English, German, French and Spanish stop words.
_STOP_WORDS = (
    "the of and to a in is that it for with as was on by this are from you we our your more "
    "der die und das mit von le la les des et un el que los con por"
).split()


class Prose(Random):
    """A seeded random number generator with helpers for generating words and sentences."""

    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._lexicon = [self.new_word() for _ in range(4000)] + _STOP_WORDS * 50

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def new_word(self) -> str:
        syllables = range(self.randint(1, 4))
        return "".join(self.choice(_ONSETS) + self.choice(_RHYMES) for _ in syllables)

    def name(self) -> str:
        """Generate a random ASCII-only word."""
        return self.new_word().encode("ascii", "replace").decode().replace("?", "e")

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def words(self, min_count: int, max_count: int) -> str:
        return " ".join(
            self.choices(self._lexicon, k=self.randint(min_count, max_count))
        ).capitalize()

    def sentences(self, min_count: int, max_count: int) -> str:
        count = self.randint(min_count, max_count)
        return " ".join(
            self.words(1, 20) + self.choice("......?!") for _ in range(count)
        )
