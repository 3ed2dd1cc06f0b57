"""Default keyword vocabularies. All are parameters of the operators that use them.

Order matters: mentions are listed and tags are assigned in the order given here.
"""

from __future__ import annotations

# Keywords that make an article crypto-relevant (substring match on lower-cased text).
RELEVANCE_KEYWORDS = [
    "bitcoin", "btc", "ethereum", "eth", "crypto", "blockchain", "solana", "cardano",
    "polygon", "defi", "nft", "web3", "binance", "coinbase", "trading", "altcoin", "stablecoin",
]

# Asset names and tickers reported as article mentions, in this order; aliases are not merged.
MENTION_KEYWORDS = [
    "bitcoin", "btc", "ethereum", "eth", "cardano", "ada", "polkadot", "dot",
    "chainlink", "link", "litecoin", "ltc", "ripple", "xrp", "stellar", "xlm",
    "dogecoin", "doge", "binance", "bnb", "solana", "sol", "avalanche", "avax",
]

# Topic tags and the keywords that trigger each, in tag order; 'crypto' when none match.
TAG_KEYWORDS = [
    ("bitcoin", ["bitcoin", "btc"]),
    ("ethereum", ["ethereum", "eth"]),
    ("solana", ["solana", "sol"]),
    ("defi", ["defi", "finance décentralisée"]),
    ("nft", ["nft", "token non fongible"]),
    ("regulation", ["réglementation", "régulation"]),
    ("france", ["france", "français"]),
]
DEFAULT_TAG = "crypto"

# Words that flip and halve the polarity of the next scored word (English and French).
NEGATORS = ["not", "no", "never", "pas", "ne", "jamais"]

# Tracked producer assets: coin slug and ticker; the exchange pair is the ticker + USDT.
TRACKED_ASSETS = [
    ("bitcoin", "BTC"), ("ethereum", "ETH"), ("solana", "SOL"), ("cardano", "ADA"), ("polkadot", "DOT"),
]

# Fallback EUR/USD rate for coins missing from a poll's quote map.
EUR_PER_USD = 0.92
