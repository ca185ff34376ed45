#: Texts made up for the tests: empty, blank, repeated, long, in several scripts, with control characters and a special token.
TEXTS = [
    None, "", " ", "\n\n", "a", "The cat sat on the mat. The cat sat on the mat.", "a  b   c \n\t d ", "It's we'll THEY'RE 'S don't",
    "x<|endoftext|>y", "one  <|endoftext|> two", "\x1c\x1fa\x00b", "straße ÜBER naïve œuvre", "Привет, мир! שלום", "日本語のテキスト 、。",
    "🙂🙂 ok 👩‍👩‍👧", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "-" * 3000, "12345678901234567890 3.14", "word " * 5000, "#$%&|<>*" * 50,
    "The cat sat on the mat. The cat sat on the mat.", "\x85next line\xa0no-break",
]
