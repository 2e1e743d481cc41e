"""Labelled examples for the personal-data tagger.

All names, addresses and numbers are invented.  A passage in braces is personal data
of the kind named before the bar; the rest is ordinary text.
"""

EXAMPLES = """
write to {email|anna.berg@mail.example.com} or ring {phone|+1 (202) 555-0143} today
{phone|+1 (415) 555-0199} {card|4539578763621486} was on the form
{card|4716461583322103} {phone|+1 (303) 555-0110} was on the slip
{email|j.doe.77@post.example.org} {phone|+1 (212) 555-0175} {card|4485275742308327}
{ip|203.0.113.27} {phone|+1 (617) 555-0133} logged in
{phone|+1 (808) 555-0121} {ip|198.51.100.4} logged out
{card|4532015112830366} {ip|192.0.2.146} {email|kim_99@lab3.example.net}
{ip|10.20.30.40} {card|4024007103939509} and 12 more
{card|4556737586899855} {card|4916338506082832} both expired
{phone|+1 (503) 555-0162} {phone|+1 (971) 555-0184} both busy
{ip|172.16.254.1} {ip|8.8.4.4} both down
{email|a.b@c1.example.com} {email|d-e@f2.example.com} both bounced
reach {phone|+44 20 7946 0958} or {phone|+49 30 901820} abroad
local {phone|(202) 555-0188} and {phone|(312) 555-0147} only
{card|5105 1051 0510 5100} {phone|+1 (702) 555-0116} in groups
{phone|+1 (602) 555-0190} {card|3782 822463 10005} in groups
{phone|+1 (907) 555-0128} {email|mia.01@mail7.example.com} {ip|45.67.89.101}
{email|tom.22@mail1.example.com} {ip|77.20.13.250} {phone|+1 (385) 555-0155}
paid in 1999 and 2004 for 12 units at 3.50 each
on 2024-05-01 at 12:30 about 10,000 came
see (244) and (12) and (1999) below
version 1.2.3 and 10.4 and v2.0.1 of section 4.2.7
secret = 135299847ac0e0f0dc and token 373e80f4fc42f278
order 4539578763621487 and batch 1234567890123456 shipped
order 1111222233334444 4716461583322104 shipped
rows 1 2 3 4 5 6 7 8 9 10 11 12
table 100 200 300 400 500 600
id 7 8 - 9 - 10 ( 11 ) 12
about 555 or 5550 or 55501 or 555012 times
range 10-20 and 1999-2004 and 300-4000 pages
at 7 @home or meet @ 9
sum 1.5 2.25 3.125 4.0625
host 999.1.2.3 and 1.2.3.4.5 and 300.300.300.300 are wrong
a1 b2 c3d4 e5-f6 10x 20y
+ 5 and +7 and +12 points
call 911 or 112 at once
isbn 978 3 16 148410 0 printed
""".strip().splitlines()
