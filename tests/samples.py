"""Small synthetic input files shared across tests."""

SUMMARY_FILES = {
    "ip_summary_20251001.csv": """\
IP,hits,first_seen,last_seen,cnt_4xx,cnt_5xx,dur_min
192.0.2.1,600,2025-10-01 10:00:00,2025-10-01 10:10:00,420,0,10
192.0.2.2,1000,2025-10-01 00:00:00,2025-10-01 16:40:00,0,50,1000
192.0.2.3,32,2025-10-01 09:00:00,2025-10-01 09:00:10,1,0,0.17
192.0.2.4,x,2025-10-01 09:00:00,2025-10-01 09:30:00,,,
""",
    "ip_summary_20251002.csv": """\
IP,cnt_5xx,cnt_4xx,hits,first_seen,last_seen
192.0.2.1,0,420,600,2025-10-02 10:00:00,2025-10-02 10:10:00
192.0.2.5,1,0,10,bad,bad
""",
}

OWNER_FILE = """\
autonomous_system_organization,remark,network,autonomous_system_number
Korea Telecom,,192.0.2.0/25,64500
"Far, ""Away"" Example",,203.0.113.0/24,64502
"""

ABUSE_LIST = """\
ipAddress,abuseConfidenceScore,note
" 192.0.2.1 ",100,padded
192.0.2.1,90,"two
lines"
2001:DB8::1,100,upper case
192.0.2.2,x,bad score
198.51.100.9,20,unseen
,70,no address
"""

IP_TABLE = """\
IP,hits,Note,rack.no
192.0.2.1,600,a,1
2001:db8::1,700,b,2
192.0.2.2,5,c,3
203.0.113.5,1,d,4
,9,e,5
"""
