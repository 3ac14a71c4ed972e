"""Hand-written code, config, command and prose samples for evaluating the secret scanner.

Every credential, host and name is made up for the tests.
"""

# (template, secret) pairs, where `{}` is the placeholder for the secret.
SECRET_CASES = [
    ("spring.datasource.password={}\nspring.jpa.show-sql=true", "Wq7!rTz0_mEadow"),
    ("    POSTGRES_PASSWORD: {}\n    POSTGRES_DB: ledger", "k2Vn8sLp4QxZ"),
    (
        '{{"client_id": "reports", "client_secret": "{}"}}',
        "Zp3~x8Q.Lm0vB_7tRk2Yd9sHn4Wc",
    ),
    (
        "curl -H 'X-Api-Key: {}' https://api.invalid/v2/items",
        "9fK2mQ7xLp0ZtR4vNs8bYw3C",
    ),
    ("redis://:{}@cache.invalid:6379/0", "h7Gd02kLmQ9x"),
    ("amqps://worker:{}@queue.invalid/jobs", "T9v-Lq2_Zr81"),
    ("Server=db.invalid;User Id=app;Password={};Encrypt=true", "Mv4$kq9Xw2Lp"),
    ("conn = connect(host=HOST, user='etl', passwd='{}')", "r0ck&Gravel_77"),
    ("define('DB_PASSWORD', '{}');", "Yt6^pQ1z!mK9"),
    ("$config['smtp_pass'] = '{}';", "b8Nf3Kz0Qw5L"),
    (":secret_key_base => '{}'", "c41e9b07d2f6a8351be0947cda62f3189e5b7c04"),
    ("const signingKey = `{}`;", "Hs8Lq2Vx9Zm4Kt7Rb1Nc6Wd3Pf0Gy5Ju"),
    ("//registry.invalid/:_authToken={}", "5d0c7e1a-93b4-4f28-a6d1-08be7c2f9a35"),
    ("machine files.invalid login deploy password {}", "Qz5vT8nB2xLk"),
    ("CREATE USER reader IDENTIFIED BY '{}';", "Ln3#Vq8z_Tr0"),
    ("ALTER ROLE loader WITH PASSWORD '{}';", "pX7w!Kd2-Ms9"),
    ("curl -u admin:{} https://ci.invalid/job/build", "Rk8vZ2qLx7Tn"),
    (
        "https://maps.invalid/tiles?zoom=4&access_token={}&lang=en",
        "Bq7Xn2Lw9Kd4Zt8Vr1Mc5Hs0",
    ),
    ('<add key="MailPassword" value="{}" />', "Gf5!tZ9qLw2x"),
    ("- name: SERVICE_TOKEN\n  value: {}", "n4Kx8Qb2Zv7Lm1Tr9Wc3Hd6Ys0Pf"),
    ("ENV ADMIN_PASSWORD {}", "Jw9x-Tq4_Lz7"),
    ("Cookie: theme=dark; session_token={}", "e8Zk3Qv7Lx1Nb5Tm9Rc2Wd6H"),
    ("Your temporary password is {} and expires tomorrow.", "Vb7#kQ2m9Lx"),
    ("os.environ['STORE_SECRET'] = \"{}\"", "u3/Kq9Zx+7LmT2vRb8Nc1Wd5Hs0PfYg4JaE6oXiU"),
]

CLEAN_CASES = [
    "password = os.environ['DB_PASSWORD']",
    "api_key: ${SERVICE_API_KEY}",
    "token = request.headers.get('Authorization')",
    "self.password = password",
    "secret_name: billing-database-credentials",
    "password_min_length = 12",
    '"token_type": "bearer", "expires_in": 3600',
    "private_key_path = /etc/ssl/private/server.key",
    "Password: required, and at least twelve characters long.",
    "The key: patience, because dough cannot be hurried.",
    "Forgot your password? Choose a new one in the settings.",
    "Your password is incorrect or has expired.",
    "A token of appreciation was handed to every volunteer in 2019.",
    "Fixed in commit 3f9a1c07be5d42e8a6710cd9b3e4f2857a6d0c1b last week.",
    "request_id=7c1e4b90-2d5a-4e83-9f06-b1a8d3c57e24 status=200",
    "sha256: 9b74c9897bac770ffc029102a200c5de1f3a6e8d40b2c7915e6f0a3d8c4b7e21",
    "See https://docs.invalid/guides/AuthenticationAndAuthorization2024/index.html",
    "class AbstractSingletonProxyFactoryBean2 extends BaseConfigurationLoader",
    '<input type="password" name="password" autocomplete="current-password">',
    "ssh://deploy@build.invalid:2222/srv/releases",
    "max_tokens=4096, tokenizer='word-pieces-32k'",
    "Part number XK-2291-BLU-0047 ships on 2024-03-18T09:30:00Z.",
    "The suspect was identified by 'several witnesses' that night.",
    "define('DB_CHARSET', 'utf8mb4');",
    "Fill in the `password:` field and then `user`.",
    "Enter the password 3 times to unlock it.",
    "docker run -u 1000:1000 worker",
    "key, value = line.split('=')",
]
