"""Explicit schemas for all inputs. The library never uses schema inference."""

EVENT = "struct<version:string,event:string,time:string,commit:string>"
DEPENDENCIES = f"array<struct<name:string,usage:array<{EVENT}>>>"
PACKAGE_DOC = f"name string, source string, dependencies {DEPENDENCIES}"

SNAPSHOT_FILE = "repo string, file_name string, body string, landed_at timestamp_ntz"
SNAPSHOT_PATH = "path string, body string"
PACKAGE_FILE = "file_path string, body string"
REPO_FILE = "repo string, body string, landed_at timestamp_ntz"
USAGE = "package_id string, usage_date date, usage_count int"
SEARCH = "search_id bigint, searched_at timestamp_ntz, search_text string"
CRAWL_REQUEST = "source string, repo string"

_PERSON = "struct<name:string,email:string,date:string>"
COMMIT_LISTING = (
    f"repo string, page_no int, sha string, author {_PERSON}, committer {_PERSON}, "
    "message string, fetched_at timestamp_ntz"
)
CONTENT_RESPONSE = (
    "response_id bigint, repo string, sha string, http_status int, body string, "
    "fetched_at timestamp_ntz"
)
REPO_RESPONSE = (
    "response_id bigint, repo string, fetched_at timestamp_ntz, repo_id bigint, full_name string, "
    "owner struct<login:string,id:bigint,type:string,site_admin:boolean>, description string, "
    "fork boolean, created_at timestamp_ntz, pushed_at timestamp_ntz, stargazers_count bigint, "
    "forks_count bigint, language string, default_branch string, "
    "meta struct<etag:string,last_modified:string,status:string>"
)
ARCHIVE_LINE = (
    "event_id bigint, event_type string, actor_id bigint, actor_login string, repo_id bigint, "
    "repo string, payload string, created_at timestamp_ntz"
)
ACTIVITY_EVENT = f"{ARCHIVE_LINE}, file_name string"

TABLES = {
    "snapshot_files": SNAPSHOT_FILE,
    "package_docs": PACKAGE_DOC,
    "package_files": PACKAGE_FILE,
    "stored_usage": USAGE,
    "search_log": SEARCH,
    "crawl_requests": CRAWL_REQUEST,
    "commit_listings": COMMIT_LISTING,
    "content_responses": CONTENT_RESPONSE,
    "repo_files": REPO_FILE,
    "repo_responses": REPO_RESPONSE,
    "activity_events": ACTIVITY_EVENT,
}
