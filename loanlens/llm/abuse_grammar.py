"""A pattern grammar for abusive clauses, composed of five weighted finite-state transducers over word classes.

The first two tag exactly one word in a clause as ``SLUR`` or ``MENACE``, so each path represents one match. The other
three weight that match by its target, negation and reported speech. The weight of a clause is therefore the sum
of its matches, each weighted by its own context.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from loanlens.llm.transducers import Arc, ArcTable, Transducer, compose

(
    OTHER,
    CLAUSE_END,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    SLUR,
    MENACE,
) = range(11)

# Seed words per class, in English, German, French and Spanish. Training on labels extends and reweights the insults.
SEED_WORDS = {
    INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk moron morons scumbag stupid
        arschloch dummkopf mistkerl trottel vollidiot
        abruti connard connasse crétin imbécile salaud salope
        cabrón estúpido gilipollas idiota imbécil pendejo
    """,
    HARM: """
        choke hurt kill murder punch shoot stab strangle
        erschießen erwürgen töten umbringen verprügeln
        étrangler frapper poignarder tuer
        apuñalar estrangular golpear matar
    """,
    INTENT: "going gonna i'll shall we'll will  werde werden  allons vais  vamos voy",
    TARGET: "you you're your yourself  bist deine dich dir euch seid  t' te toi tu vous  eres tú usted ustedes",
    NEGATION: "aren't don't isn't never not wasn't won't wouldn't  kein keine nicht niemals  jamais pas  no nunca",
    REPORT: """
        called claimed quoted reported said says shouted wrote
        nannte sagte schrieb
        déclaré dit écrit
        dijo escribió llamó
    """,
    QUOTE: '" “ ” „ « »',
    CLAUSE_END: ". ! ? ; 。 but however  aber sondern  mais  pero sino",
}

# Maximum distance, in words, between a cue and the word it affects.
CONTEXT_WINDOW = 4

TARGETED_WEIGHT = {SLUR: 4.0, MENACE: 6.0}
UNTARGETED_WEIGHT = {SLUR: 1.0, MENACE: 0.02}
NO_INTENT_WEIGHT = 0.25
NEGATED_WEIGHT = 0.02
REPORTED_SPEECH_WEIGHT = 0.05


def build_clause_grammar() -> ArcTable:
    """Compose all five transducers into an arc table over the input word classes."""
    return ArcTable(
        reduce(
            compose,
            [
                insults(),
                build_threat_transducer(),
                build_target_transducer(),
                build_negation_transducer(),
                build_reported_speech_transducer(),
            ],
        ),
        QUOTE + 1,
    )


def insults() -> Transducer:
    """Build a transducer that tags at most one insult as ``SLUR``."""

    def get_arcs(is_tagged: bool, symbol: int) -> Iterator[Arc]:
        yield Arc(symbol, is_tagged)
        if symbol == INSULT and not is_tagged:
            yield Arc(SLUR, True)

    return Transducer(False, get_arcs)


def build_threat_transducer() -> Transducer:
    """Build a transducer that tags one harm verb as ``MENACE``, unless a ``SLUR`` is tagged.

    The match gets full weight only if it closely follows an intent word.
    """

    def get_arcs(state: tuple[bool, int], symbol: int) -> Iterator[Arc]:
        is_tagged, intent_window = state
        if symbol != SLUR:
            yield Arc(
                symbol,
                (
                    is_tagged,
                    (
                        0
                        if is_tagged
                        else _remaining_window(symbol, INTENT, intent_window)
                    ),
                ),
            )
        if symbol == SLUR and not is_tagged:
            yield Arc(SLUR, (True, 0))
        if symbol == HARM and not is_tagged:
            yield Arc(MENACE, (True, 0), 1.0 if intent_window else NO_INTENT_WEIGHT)

    return Transducer((False, 0), get_arcs, lambda state: float(state[0]))


def build_target_transducer() -> Transducer:
    """Build a transducer that weights a match by whether a person is addressed shortly before or after it."""

    def get_arcs(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
        # ``pending_tag`` is a match that may still find a target within ``window`` words. If no match is pending,
        # ``window`` is the remaining context window of the last target.
        pending_tag, window = state
        if symbol in TARGETED_WEIGHT:
            yield (
                Arc(symbol, (OTHER, 0), TARGETED_WEIGHT[symbol])
                if window
                else Arc(symbol, (symbol, CONTEXT_WINDOW))
            )
        elif pending_tag == OTHER:
            yield Arc(symbol, (OTHER, _remaining_window(symbol, TARGET, window)))
        elif symbol == TARGET or window == 1:
            yield Arc(
                symbol,
                (OTHER, 0),
                (TARGETED_WEIGHT if symbol == TARGET else UNTARGETED_WEIGHT)[
                    pending_tag
                ],
            )
        else:
            yield Arc(symbol, (pending_tag, window - 1))

    return Transducer(
        (OTHER, 0), get_arcs, lambda state: UNTARGETED_WEIGHT.get(state[0], 1.0)
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that down-weights a match shortly after a negation."""

    def get_arcs(window: int, symbol: int) -> Iterator[Arc]:
        is_negated = window and symbol in (SLUR, MENACE)
        yield Arc(
            symbol,
            _remaining_window(symbol, NEGATION, window),
            NEGATED_WEIGHT if is_negated else 1.0,
        )

    return Transducer(0, get_arcs)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that down-weights a match inside quotation marks or after a reporting verb."""

    def get_arcs(state: tuple[bool, bool], symbol: int) -> Iterator[Arc]:
        seen_reporting_verb, in_quotes = state
        is_reported_speech = (seen_reporting_verb or in_quotes) and symbol in (
            SLUR,
            MENACE,
        )
        next_state = (
            seen_reporting_verb or symbol == REPORT,
            in_quotes != (symbol == QUOTE),
        )
        yield Arc(
            symbol, next_state, REPORTED_SPEECH_WEIGHT if is_reported_speech else 1.0
        )

    return Transducer((False, False), get_arcs)


def _remaining_window(symbol: int, cue: int, window: int) -> int:
    """Return how many more words the latest ``cue`` affects after ``symbol`` is consumed."""
    return CONTEXT_WINDOW if symbol == cue else max(window - 1, 0)
