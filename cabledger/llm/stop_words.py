"""Stop word lists for the languages that the operators support by default."""

STOP_WORDS = {
    "en": "the of and to a in is that for it as was with be by on not this are or from at".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec".split(),
}

ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words})
)
