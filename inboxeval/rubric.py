"""Label domains, grading weights and task thresholds of the email-triage evaluation.

Everything a score depends on lives in one frozen :class:`Rubric`, so history can be re-scored under new
weights by passing another instance.  The default values below are the evaluation's published rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

# Label domains, in their canonical order.
PRIORITIES = ("low", "medium", "high", "urgent")
CATEGORIES = ("spam", "newsletter", "support", "sales", "internal", "billing", "security")
ROUTES = ("trash", "archive", "support_team", "sales_team", "inbox", "billing_team", "security_team", "human_review")

# Labels used when an answer gives no usable value: priority, category, route.
DEFAULT_PRIORITY, DEFAULT_CATEGORY, DEFAULT_ROUTE = "low", "spam", "trash"

# The route each category goes to when the email is neither critical nor phishing.
STANDARD_ROUTE = MappingProxyType({
    "spam": "trash",
    "newsletter": "archive",
    "support": "support_team",
    "sales": "sales_team",
    "internal": "inbox",
    "billing": "billing_team",
    "security": "security_team",
})

# Sender domain endings that mark a suspicious (likely phishing) sender.
SUSPICIOUS_SUFFIXES = (".xyz", ".co", ".net")

# Placeholders a template may use.
KNOWN_PLACEHOLDERS = ("name", "product", "plan", "day", "amount", "id")

# Template pools.
POOLS = ("standard", "critical", "phishing", "escalation", "cluster")

# Success threshold of each task's mean clamped reward per episode.
TASK_THRESHOLDS = MappingProxyType({
    "spam-detection": 0.6,
    "priority-classification": 0.5,
    "full-triage": 0.4,
    "critical-escalation": 0.6,
    "action-orchestrator": 0.3,
    "threat-assessment": 0.3,
})
TASKS = tuple(TASK_THRESHOLDS)


def _frozen(d):
    return MappingProxyType(dict(d))


@dataclass(frozen=True)
class Rubric:
    """Weights of the per-email grade and the episode-level reward shaping."""

    # Base score: weight of a right field, and the share of partial credit paid on a wrong one.
    priority_weight: float = 1.0
    category_weight: float = 0.5
    route_weight: float = 0.3
    priority_partial: float = 0.6
    category_partial: float = 0.25
    pair_bonus: float = 0.1      # priority and at least one other field right
    triple_bonus: float = 0.2    # all three right

    # Partial credit, (true priority, predicted priority) -> credit.
    priority_credit: MappingProxyType = field(default_factory=lambda: _frozen({
        ("low", "medium"): 0.5, ("low", "high"): 0.3, ("low", "urgent"): 0.2,
        ("medium", "low"): 0.3, ("medium", "high"): 0.5, ("medium", "urgent"): 0.3,
        ("high", "low"): 0.05, ("high", "medium"): 0.4, ("high", "urgent"): 0.6,
        ("urgent", "low"): 0.0, ("urgent", "medium"): 0.1, ("urgent", "high"): 0.5,
    }))
    # Partial credit, (true category, predicted category) -> credit; other pairs get 0.
    category_credit: MappingProxyType = field(default_factory=lambda: _frozen({
        ("spam", "newsletter"): 0.6, ("newsletter", "spam"): 0.5, ("spam", "security"): 0.4,
        ("security", "internal"): 0.2, ("security", "support"): 0.3, ("support", "sales"): 0.3,
        ("support", "internal"): 0.3, ("sales", "support"): 0.3, ("billing", "support"): 0.3,
        ("internal", "support"): 0.3, ("newsletter", "internal"): 0.3,
    }))

    # Urgency multiplier by true priority; anything else gets 1.0.
    urgency: MappingProxyType = field(default_factory=lambda: _frozen({
        "low": 0.8, "medium": 1.0, "high": 1.5, "urgent": 2.0,
    }))

    # Episode shaping.
    streak_bonus: float = 0.3
    streak_min: int = 3
    # Under-prioritising penalty, (true priority, predicted priority) -> penalty (logged positive).
    overload_penalty: MappingProxyType = field(default_factory=lambda: _frozen({
        ("urgent", "low"): 0.75, ("urgent", "medium"): 0.6, ("high", "low"): 0.5, ("high", "medium"): 0.5,
    }))
    # Late handling: (true priority, free steps, penalty per later step).
    late_urgent: tuple = (3, 0.05)
    late_high: tuple = (6, 0.025)
    escalation_divisor: float = 1.5
    phishing_bonus: float = 0.15
    phishing_sender_bonus: float = 0.225
    phishing_miss_penalty: float = 0.8
    dependency_bonus: float = 0.4
    coherence_weight: float = 0.5

    # Training reward: flat penalty when urgent or high is called low or medium.
    training_underprioritise_penalty: float = 0.5

    # Task reward clamp.
    reward_floor: float = 0.01
    reward_ceiling: float = 0.99

    @property
    def max_base(self) -> float:
        return (self.priority_weight + self.category_weight + self.route_weight
                + self.pair_bonus + self.triple_bonus)


DEFAULT_RUBRIC = Rubric()


# --- Action-plan rubric ------------------------------------------------------------------------------------------
# Systems a plan is expected to involve, by true priority and by true category (the two sets are united).
EXPECTED_SYSTEMS_BY_PRIORITY = MappingProxyType({
    "urgent": ("pagerduty", "slack"),
    "high": ("jira", "slack"),
    "medium": ("jira",),
    "low": (),
})
EXPECTED_SYSTEMS_BY_CATEGORY = MappingProxyType({
    "security": ("security_scan", "slack"),
    "billing": ("accounting", "email"),
    "support": ("jira", "email"),
    "sales": ("crm", "email", "calendar"),
    "internal": ("slack",),
    "spam": (),
    "newsletter": (),
})
# Roles a plan is expected to notify, by true priority; matched as substrings of the listed stakeholders.
EXPECTED_STAKEHOLDERS = MappingProxyType({
    "urgent": ("cto", "vp engineering", "on-call engineer", "account manager"),
    "high": ("team lead", "account manager"),
    "medium": ("team lead",),
    "low": (),
})
# Deadline wording that counts as well calibrated, by true priority.
DEADLINE_WORDS = MappingProxyType({
    "urgent": ("1 hour", "30 min", "immediate", "asap"),
    "high": ("4 hour", "today", "same day", "end of day"),
})
# Action names that count as drafting a reply.
REPLY_ACTIONS = ("draft_reply", "reply", "respond", "email")

# --- Threat-report rubric ----------------------------------------------------------------------------------------
# Attack vectors a threat type may name (matched as substrings).
ATTACK_VECTORS = (
    "ceo_impersonation", "business_email_compromise", "credential_phishing", "invoice_fraud", "spear_phishing",
    "fake_document", "fake_it_support", "phishing", "social_engineering", "bec", "fraud",
)
# Phishing indicators a report may list (matched as substrings of the lower-cased, underscored entries).
PHISHING_INDICATORS = (
    "spoofed_domain", "suspicious_url", "urgency_pressure", "credential_request", "unusual_request",
    "secrecy_pressure", "ceo_impersonation", "executive_impersonation", "changed_bank_details", "fake_login",
    "typosquatting", "impersonation",
)
# Words that mark a sensible recommended action.
GOOD_ACTIONS = ("quarantine", "notify", "security", "block", "investigate", "verify", "report")
# Threat types that mean "no threat".
BENIGN_THREAT_TYPES = ("", "none", "legitimate")
