"""Domain constants. Each one is also a keyword parameter of the functions that use it."""

# Mint address of wrapped SOL, the chain's native coin.
SOL_MINT = "So11111111111111111111111111111111111111112"

# Decimals assumed for every token, and the decimals of SOL (1 SOL = 1e9 lamports).
TOKEN_DECIMALS = 6
NATIVE_DECIMALS = 9

# Zone of the second, local-time label of each trade (UTC+3 all year).
LOCAL_ZONE = "Europe/Moscow"

# Text layout of every time label in the output, in Spark datetime pattern syntax.
TIME_LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Length of one scheduled cycle and the event-time delay streams wait for late rows.
CYCLE = "5 minutes"
WATERMARK_DELAY = "5 minutes"
