"""Small weighted transducers over word classes, and their composition."""

from __future__ import annotations

from dataclasses import dataclass

#: Word classes a clause is made of; all other words leave every transducer where it is.
INSULT, THREAT, TARGET, NEGATION, SPEECH = "insult", "threat", "target", "negation", "speech"
CLASSES = [INSULT, THREAT, TARGET, NEGATION, SPEECH]


@dataclass(frozen=True)
class Transducer:
    """Arcs ``(state, class) -> (next state, class passed on, factor)``, from state 0.

    A class without an arc passes unchanged with factor 1.
    """

    arcs: dict[tuple[int, str], tuple[int, str, float]]

    def step(self, state: int, word: str) -> tuple[int, str, float]:
        return self.arcs.get((state, word), (state, word, 1.0))


#: After a negation, hostile words count little: "you are not stupid".
NEGATED = Transducer(
    {
        (0, NEGATION): (1, NEGATION, 1.0),
        (1, INSULT): (1, INSULT, 0.4),
        (1, THREAT): (1, THREAT, 0.2),
    }
)
#: After a verb of speech they are someone else's: "she said they were scum".
REPORTED = Transducer(
    {
        (0, SPEECH): (1, SPEECH, 1.0),
        (1, INSULT): (1, INSULT, 0.6),
        (1, THREAT): (1, THREAT, 0.5),
    }
)
#: Words aimed at a person weigh more, and a threat is one only when aimed at someone.
AIMED = Transducer(
    {
        (0, TARGET): (1, TARGET, 1.0),
        (0, THREAT): (2, THREAT, 0.1),
        (1, INSULT): (1, INSULT, 1.3),
        (1, THREAT): (1, THREAT, 1.0),
        (2, TARGET): (1, THREAT, 0.9),
        (2, INSULT): (2, INSULT, 1.0),
    }
)


def compose(*parts: Transducer) -> list[dict[str, tuple[int, str, float]]]:
    """One machine that passes each class through all parts: arcs of each reachable state, by class."""
    states, machine = [(0,) * len(parts)], []
    while len(machine) < len(states):
        arcs = {}
        for word in CLASSES:
            following, out, factor = [], word, 1.0
            for part, state in zip(parts, states[len(machine)], strict=True):
                state, out, own = part.step(state, out)
                following.append(state)
                factor *= own
            if tuple(following) not in states:
                states.append(tuple(following))
            arcs[word] = (states.index(tuple(following)), out, factor)
        machine.append(arcs)
    return machine


CLAUSE = compose(NEGATED, REPORTED, AIMED)


def clause_weight(words: list[tuple[str, float]]) -> float:
    """The weight of a clause given as word classes and their own weights, in order."""
    state, total, threat = 0, 0.0, 0.0
    for word, weight in words:
        state, out, factor = CLAUSE[state][word]
        if word == THREAT:
            threat = weight
        if out in (INSULT, THREAT):
            total += factor * (threat if out == THREAT else weight)
    return total
