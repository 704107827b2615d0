"""Stop words (the most frequent function words), keyed by language code."""

STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to a in is that it for was on with as be by this are at from have".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
    "it": "di e il la che a per in un è del non una le con si da della i al".split(),
    "nl": "de van het een en in is dat op te zijn voor met die niet aan er om ook als".split(),
    "pt": "de a o que e do da em um para é com não uma os no se na por mais".split(),
}
